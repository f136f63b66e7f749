"""Tests against hand-calculated results for a small retail dataset, independent of any SQL.

The dataset's monthly panel has six rows::

    month 30   shop 3: item 30 sells 1
    month 32   shop 1: item 10 sells 25 + 2     shop 2: item 10 sells nothing (a NaN count)
    month 33   shop 1: item 10 sells 3 + 3, item 20 is returned once, item 99 has a null count
"""

import math

import pytest

from panelcast.plans import features, ingest, inspection, panels
from tests.support import rows_of, sale, write_inputs

PRIOR = 0.3343
SALES = [
    *(
        sale(33, 1, 10, 3.0),
        sale(33, 1, 10, 3.0),
        sale(33, 1, 20, -1.0),
        sale(33, 1, 99, None),
    ),
    *(sale(32, 1, 10, 25.0), sale(32, 1, 10, 2.0), sale(32, 2, 10, math.nan)),
    sale(30, 3, 30, 1.0),
    *(sale(None, 1, 10, 5.0), sale(40, None, 10, 5.0), sale(40, 1, None, 5.0)),
]


@pytest.fixture(scope="module")
def chain(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("chain"),
        daily_sales=SALES,
        forecast_pairs=[(0, 1, 10), (1, 2, 20), (2, 1, 50), (3, 9, 10), (4, 9, 50)],
        item_catalog=[(10, "A", 7), (20, "B", None), (30, "C", 8)],
        shops=[(1, "One"), (2, "")],
        item_categories=[(7, None)],
    )


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def test_input_profile(spark, chain):
    profile = rows_of(inspection.input_profile(spark, chain))
    assert len(profile) == 16
    assert set(profile) >= {
        ("daily_sales", "item_cnt_day", "double", 2, 11, 2),
        ("daily_sales", "sale_date", "date", 1, 11, 11),
        ("forecast_pairs", "id", "bigint", 3, 5, 0),
        ("item_categories", "item_category_name", "string", 1, 1, 1),
        ("shops", "shop_name", "string", 1, 2, 0),
    }


def test_input_integrity_report(spark, chain):
    assert rows_of(inspection.input_integrity_report(spark, chain)) == [
        ("catalog_null_category", 3, 1),
        ("catalog_unknown_category", 3, 1),
        ("pairs_unknown_item", 5, 2),
        ("pairs_unknown_shop", 5, 2),
        ("sales_count_above_20", 11, 1),
        ("sales_missing_count", 11, 2),
        ("sales_month_outside", 11, 2),
        ("sales_negative_count", 11, 1),
        ("sales_null_key", 11, 3),
        ("sales_repeated_row", 11, 1),
        ("sales_unknown_item", 11, 1),
        ("sales_unknown_shop", 11, 1),
    ]


def test_sales_preview(spark, chain):
    preview = rows_of(inspection.sales_preview(spark, chain))
    assert [row[0] for row in preview] == list(range(10))
    expected = [SALES[i] for i in (7, 5, 4, 6, 0, 1, 2, 3, 10, 9)]
    assert repr([row[1:] for row in preview]) == repr(expected)


def test_activity_spans(spark, tmp_path):
    sales = [sale(month, 1, month % 2, 0.0) for month in (2, 3, 6)]
    input_dir = write_inputs(tmp_path, daily_sales=sales)
    assert rows_of(inspection.activity_spans(spark, input_dir)) == [
        ("item", 0, 2, 6, 2, 3),
        ("item", 1, 3, 3, 1, 0),
        ("shop", 1, 2, 6, 3, 2),
    ]


def test_forecast_pair_coverage(spark, chain):
    assert rows_of(inspection.forecast_pair_coverage(spark, chain)) == [
        (0, "has_rows", 33, 33),
        (1, "never_together", None, None),
        (2, "new_item", None, None),
        (3, "new_shop", None, None),
        (4, "new_both", None, None),
    ]


def test_lagged_month_totals(spark, chain):
    assert rows_of(panels.lagged_month_totals(spark, chain)) == [
        *[(30, 3, 30, 1, 0, 0), (32, 1, 10, 22, 0, 0), (32, 2, 10, 0, 0, 0)],
        *[(33, 1, 10, 6, 22, 22), (33, 1, 20, 0, 22, 0), (33, 1, 99, 0, 22, 0)],
        *[(34, 1, 10, None, 6, 6), (34, 1, 50, None, 6, 0), (34, 2, 20, None, 0, 0)],
        *[(34, 9, 10, None, 0, 6), (34, 9, 50, None, 0, 0)],
    ]


def test_pair_encodings(spark, tmp_path):
    """With five rows in five folds, each encoding is the mean of other rows with the same key."""
    pair_counts = [(1, 10, 1.0), (1, 10, 3.0), (1, 20, 8.0), (2, 20, 4.0), (3, 30, 9.0)]
    sales = [sale(month, *row) for month, row in enumerate(pair_counts)]
    input_dir = write_inputs(
        tmp_path, daily_sales=sales, item_catalog=[(10, "A", 7), (30, "C", 7)]
    )
    assert rows_of(features.pair_encodings(spark, input_dir)) == approx_rows(
        [
            (1, 10, 7, 5, 2, 5.5),
            (1, 20, None, 2, 4, 4),
            (2, 20, None, 5.25, 8, 8),
            (3, 30, 7, 4, 4, 2),
        ]
    )


def test_ingest_item_files(spark, tmp_path):
    # Synthetic CSV data with deliberately malformed records.
    lines = ['" A, ""B""\\ ", 1 ,7', ",2,", ",2,", "C,-3,7", "D,4,x", '"E,5,7', "F,6"]
    content = "\ufeffitem_name,item_id,item_category_id\r\n\r\n" + "\r\n".join(lines)
    files = [("a", content), ("b", "item_name,id,item_category_id\nG,7,7"), ("c", None)]
    accepted_df = ingest.ingest_item_files(
        spark, write_inputs(tmp_path, item_files=files)
    )
    assert rows_of(accepted_df) == [
        ("a", 1, ' A, "B"\\ ', 7),
        *[("a", 2, None, None)] * 2,
    ]
