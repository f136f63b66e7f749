"""Tests for the panel and its lags, folds and encodings, on cases small enough to check by hand."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.functions.numbers import clamp, held_out, round_forecast
from panelcast.operators.encodings import encode_from_past, encode_out_of_fold
from panelcast.operators.features import downcast
from panelcast.operators.folds import GridOrder, fold_starts
from panelcast.operators.panel import Panel
from panelcast.plans import panels, panels_sql
from panelcast.runtime import create_local_df
from panelcast.schemas import (
    PANEL_KEYS,
    DAILY_SALES_SCHEMA,
    FOLD,
    ITEM,
    MONTH,
    PAIR_KEYS,
    SHOP,
    TARGET,
)
from tests.support import assert_same_rows, to_sorted_pandas, rows_of, run_sql, sale

SALES = [
    sale(0, 1, 10, 2.0),
    sale(0, 1, 10, 25.0),
    sale(0, 2, 11, -1.0),
    sale(1, 1, 11, 3.0),
    sale(2, 1, 10, 4.0),
    sale(2, 2, 10, 1.0),
    sale(2, 2, 12, 5.0),
]


def make_panel(spark, sales) -> Panel:
    return Panel.of(create_local_df(spark, sales, DAILY_SALES_SCHEMA))


def test_totals_lags_folds_and_encodings(spark):
    pdf = to_sorted_pandas(
        encode_out_of_fold(make_panel(spark, SALES), [ITEM], lags=[1, 2]), *PANEL_KEYS
    )
    assert list(pdf.target) == [22, 0, 0, 0, 3, 4, 0, 1, 5]
    assert list(pdf.shop_month_sales) == [22, 22, 0, 0, 3, 4, 4, 6, 6]
    assert list(pdf.item_month_sales) == [22, 0, 22, 0, 3, 5, 5, 5, 5]
    assert list(pdf.target_lag_1) == [0] * 9
    assert list(pdf.target_lag_2) == [0, 0, 0, 0, 0, 22, 0, 0, 0]
    assert list(pdf.fold) == [0, 0, 1, 1, 2, 2, 3, 3, 4]
    out_of_fold_means = [5 / 3, 1.5, 9, 1.5, 0, 23 / 3, 5, 26 / 3, 0]
    assert list(pdf.item_id_mean_enc) == pytest.approx(out_of_fold_means)


def test_out_of_fold_encoding_is_null_for_single_row(spark):
    encoded_df = encode_out_of_fold(make_panel(spark, SALES[:1]), PAIR_KEYS)
    assert rows_of(encoded_df.select(FOLD, "shop_id_mean_enc", "item_id_mean_enc")) == [
        (0, None, None)
    ]


@pytest.mark.parametrize(
    ("encode", "unaffected"),
    [(encode_out_of_fold, "fold = 2"), (encode_from_past, f"{MONTH} <= 1")],
)
def test_encodings_have_no_target_leakage(spark, encode, unaffected):
    before_df, after_df = (
        encode(make_panel(spark, sales), PAIR_KEYS).drop(
            TARGET, "shop_month_sales", "item_month_sales"
        )
        for sales in (SALES, [*SALES, sale(1, 1, 11, 9.0)])
    )
    assert rows_of(before_df.where(unaffected)) == rows_of(after_df.where(unaffected))
    assert rows_of(before_df) != rows_of(after_df)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 4)] * 3, st.integers(-2, 30)),
        min_size=1,
        max_size=30,
    )
)
def test_panel_matches_brute_force_reference(spark, sales):
    totals = Counter()
    for *key, units in sales:
        totals[tuple(key)] += min(max(units, 0), 20)
    grid = sorted(
        {
            (m, shop, item)
            for m, shop, _ in totals
            for item_month, _, item in totals
            if item_month == m
        }
    )
    starts = fold_starts(len(grid), 5)
    expected = [
        (
            m,
            s,
            i,
            totals[m, s, i],
            totals[m - 2, s, i],
            row_index,
            sum(row_index >= start for start in starts),
        )
        for row_index, (m, s, i) in enumerate(grid)
    ]

    panel = make_panel(spark, [sale(*row) for row in sales]).checkpointed()
    order = GridOrder.of_panel(panel)
    indexed_df = order.numbered_rows(panel).select(
        *PANEL_KEYS, "row_index", order.cut(5).of_cell()
    )
    actual_df = (
        panel.rows([2])
        .select(*PANEL_KEYS, TARGET, "target_lag_2")
        .join(indexed_df, PANEL_KEYS)
    )
    assert rows_of(actual_df) == expected


@given(st.integers(0, 200), st.integers(1, 9))
def test_fold_sizes_differ_by_at_most_one_with_larger_folds_first(num_rows, num_folds):
    boundaries = [0, *fold_starts(num_rows, num_folds), num_rows]
    sizes = [
        end - start for start, end in zip(boundaries, boundaries[1:], strict=False)
    ]
    assert len(sizes) == max(1, min(num_rows, num_folds))
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1


def test_random_holdout_samples_about_20_percent_per_month_and_shop(spark, sample_dir):
    split_df = panels.random_holdout_split(spark, sample_dir)
    assert_same_rows(
        split_df.drop("held_out"), run_sql(panels_sql.NET_SALES_PANEL, sample_dir)
    )
    pdf = to_sorted_pandas(split_df, *PANEL_KEYS).assign(everything=0)
    for key in ("everything", MONTH, SHOP):
        groups = pdf.groupby(key).held_out
        assert ((groups.mean() - 0.2).abs() <= 2 / groups.size() ** 0.5).all()
    assert (
        split_df.repartition(5)
        .where(F.col("held_out") != held_out(PANEL_KEYS))
        .isEmpty()
    )
    assert not split_df.where(
        F.col("held_out") != held_out(PANEL_KEYS, seed=1)
    ).isEmpty()


def test_clamp_preserves_null_and_rounding_is_half_even(spark):
    df = create_local_df(
        spark, enumerate([None, -1.0, 1 / 32, 0.00015, 21.0]), "n int, x double"
    )
    rows = rows_of(df.select("n", clamp(F.col("x")), round_forecast(F.col("x"))))
    assert [row[1] for row in rows] == [None, 0, 1 / 32, 0.00015, 20]
    assert [row[2] for row in rows] == [None, -1, 0.0312, 0.0001, 21]


def test_downcast_returns_null_on_overflow(spark):
    df = create_local_df(
        spark, [(2**31, 0.5, "a"), (7, None, "b")], "n bigint, x double, s string"
    )
    downcast_df = downcast(df, df.columns)
    assert downcast_df.dtypes == [("n", "int"), ("x", "float"), ("s", "string")]
    assert rows_of(downcast_df) == [(7, None, "b"), (None, 0.5, "a")]
