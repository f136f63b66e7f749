"""Tests for reading input directories in each supported format."""

import gzip
from datetime import date

import pytest

from panelcast.filesystem import Location
from panelcast.plans import features, inspection
from panelcast.sources.csv import MissingColumnsError, read_csv
from panelcast.sources.inputs import read_input
from tests.support import rows_of, write_inputs


def test_reads_common_file_names_and_csv_variants(spark, tmp_path):
    sales_csv = "\ufeffitem_cnt_day,a.note,item_id,shop_id,date_block_num,sale_date\r\n"
    sales_csv += "1.5,x,3.0,2,0,02.01.2021\r\n,,,,,\r\n"
    (tmp_path / "sales_train.csv.gz").write_bytes(gzip.compress(sales_csv.encode()))
    (tmp_path / "test.csv").write_text("ID,shop_id,item_id\n5,2,3\n")
    (tmp_path / "items.csv").write_bytes(
        '\ufeffitem_name,item_id,item_category_id\r\n"Игра, ""Один""",3,4\r\n'.encode()
    )
    assert rows_of(read_input(spark, tmp_path, "daily_sales")) == [
        (date(2021, 1, 2), 0, 2, 3, None, 1.5),
        (None,) * 6,
    ]
    assert rows_of(read_input(spark, tmp_path, "forecast_pairs")) == [(5, 2, 3)]
    assert rows_of(read_input(spark, tmp_path, "item_catalog")) == [
        (3, 'Игра, "Один"', 4)
    ]


def test_error_names_missing_columns(spark, tmp_path):
    (tmp_path / "daily_sales.csv").write_text("date_block_num,shop_id,count\n0,1,2\n")
    with pytest.raises(
        MissingColumnsError, match=r"sales.csv lacks .* item_id, item_cnt_day"
    ):
        read_input(spark, tmp_path, "daily_sales")


def test_error_names_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table shops"):
        read_input(spark, tmp_path, "shops")


def test_unparseable_value_fails_job(spark, tmp_path):
    (tmp_path / "shops.csv").write_text("shop_id,shop_name\nseven,A\n")
    with pytest.raises(
        Exception, match="shop_id must be of type bigint, but holds seven"
    ):
        read_input(spark, tmp_path, "shops").collect()


def test_files_with_different_headers_are_read_by_column_name(spark, tmp_path):
    table_dir = tmp_path / "forecast_pairs.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text("id,shop_id,item_id\n1,2,3\n")
    (table_dir / "b.csv").write_text("item_id,shop_id,id\n4,5,6\n")
    (table_dir / "c.csv").write_text("")
    assert rows_of(read_input(spark, tmp_path, "forecast_pairs")) == [
        (1, 2, 3),
        (6, 5, 4),
    ]


def test_decompressed_gzip_is_cached_until_source_changes(spark, tmp_path):
    file = tmp_path / "forecast_pairs.csv.gz"
    file.write_bytes(gzip.compress(b"id,shop_id,item_id\n1,2,3\n"))
    first_df, second_df = (
        read_input(spark, tmp_path, "forecast_pairs") for _ in range(2)
    )
    assert first_df.inputFiles() == second_df.inputFiles() != [file.as_uri()]
    file.write_bytes(gzip.compress(b"id,shop_id,item_id\n1,2,3\n4,5,6\n"))
    assert read_input(spark, tmp_path, "forecast_pairs").count() == 2


def test_input_profile_reports_source_columns(spark, tmp_path):
    sales_csv = (
        "date_block_num,SHOP_ID,item_id,item_cnt_day,a.note\n0,1,2,,x\n0,1,2,3,\n"
    )
    (tmp_path / "daily_sales.csv").write_text(sales_csv)
    write_inputs(
        tmp_path, forecast_pairs=[], item_catalog=[], shops=[], item_categories=[]
    )
    profile_df = inspection.input_profile(spark, tmp_path).filter(
        "table_name = 'daily_sales'"
    )
    assert rows_of(profile_df.drop("table_name")) == [
        ("SHOP_ID", "bigint", 2, 2, 0),
        ("a.note", "string", 1, 2, 1),
        ("date_block_num", "int", 1, 2, 0),
        ("item_cnt_day", "double", 1, 2, 1),
        ("item_id", "bigint", 2, 2, 0),
    ]


# Synthetic, deliberately malformed CSV exports.
EXPORTS = {
    "a 1.csv": '\ufeffn,"p,""q""",n, t,\r\n\r\n-1," 2e-5 ",9223372036854775808,1.,\r\n'
    '7,,3,02.01.2021, \r\n1,2\r\n1,"2,3,4,5\r\n',
    "b.csv": "\n\nonly\n",
    "c.csv": 'bro"ken\n1\n',
    "d.csv": "",
}
EXPORT_COLUMNS = [
    ("a 1.csv", 0, "n", "bigint", 2, 2, 0),
    ("a 1.csv", 1, 'p,"q"', "double", 2, 2, 1),
    ("a 1.csv", 2, "n", "double", 2, 2, 0),
    ("a 1.csv", 3, " t", "string", 2, 2, 0),
    ("a 1.csv", 4, "", None, 2, 2, 2),
    ("b.csv", 0, "only", None, 0, 0, 0),
]


def test_csv_profile_matches_for_table_and_directory_sources(spark, tmp_path):
    write_inputs(tmp_path, sales_files=[*EXPORTS.items(), ("e.csv", None)])
    (tmp_path / "item_files.csv").mkdir()
    for name, content in EXPORTS.items():
        (tmp_path / "item_files.csv" / name).write_bytes(content.encode())
    expected = [
        (table, *row)
        for table in ("item_files", "sales_files")
        for row in EXPORT_COLUMNS
    ]
    assert rows_of(inspection.csv_schema_profile(spark, tmp_path)) == expected


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "any.csv.gz").write_bytes(gzip.compress(EXPORTS["a 1.csv"].encode()))
    df = read_csv(Location(spark, str(tmp_path / "any.csv.gz")))
    assert df.columns == ["n", 'p,"q"', "n_2", " t", ""]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
    ]
    assert rows_of(df) == [
        (-1, 2e-5, 2.0**63, "1.", None),
        (7, None, 3.0, "02.01.2021", None),
    ]
