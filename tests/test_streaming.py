"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

from datetime import datetime

import pytest
from panelcast.sources import inputs as input_tables
from panelcast.streaming import late_reports, sales
from tests.awkward import TABLES
from tests.support import (
    assert_same_rows,
    shuffle_and_split,
    find_files_without_values,
    rows_of,
    run_sql,
    sale,
    crash_after_commit,
    crash_before_commit,
    unreadable,
    write_csv_inputs,
    write_inputs,
)
from tests.test_results_match_sql import SQL_BY_JOB


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(input_tables, "FILES_PER_BATCH", 1)


@pytest.mark.parametrize(
    ("job", "table", "sink"),
    [
        (sales.stream_monthly_sales, "daily_sales", "table"),
        (sales.stream_pair_lags, "daily_sales", "table"),
        (sales.stream_sales_file_ingest, "sales_files", "till_sales"),
        (late_reports.stream_late_sales_upsert, "late_sales", "table"),
        (late_reports.stream_late_arrivals, "late_sales", "table"),
    ],
)
def test_exactly_once_results_after_crash_and_replay(spark, tmp_path, job, table, sink):
    input_path = tmp_path / "in"
    output_path = tmp_path / "out"
    first_batch, second_batch, third_batch = shuffle_and_split(TABLES[table], 3)
    input_dir = write_inputs(
        input_path, forecast_pairs=TABLES["forecast_pairs"], **{table: first_batch}
    )
    write_inputs(input_path, **{table: second_batch})
    with crash_before_commit(sink, after=1):
        job(spark, input_dir, output_path)
    with crash_after_commit(sink):
        job(spark, input_dir, output_path)

    write_inputs(input_path, **{table: third_batch})
    assert_same_rows(
        job(spark, input_dir, output_path), run_sql(SQL_BY_JOB[job], input_dir)
    )


def test_forecast_error_updates_with_each_batch(spark, tmp_path):
    job = sales.stream_forecast_error
    rows = TABLES["daily_sales"]
    history = [row for row in rows if row[1] != 33]
    for batch in (
        history,
        *shuffle_and_split([row for row in rows if row[1] == 33], 2),
    ):
        input_dir = write_inputs(tmp_path / "in", daily_sales=batch)
        assert_same_rows(
            job(spark, input_dir, tmp_path / "out"), run_sql(SQL_BY_JOB[job], input_dir)
        )


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    job = sales.stream_monthly_sales
    input_path = tmp_path / "in"
    output_path = tmp_path / "out"
    (input_path / "daily_sales.parquet").mkdir(parents=True)
    assert job(spark, input_path, output_path).isEmpty()
    input_dir = write_inputs(input_path, daily_sales=TABLES["daily_sales"])
    assert_same_rows(
        job(spark, input_dir, output_path), run_sql(SQL_BY_JOB[job], input_dir)
    )


def test_csv_files_can_be_streamed(spark, awkward_dir, tmp_path):
    job = sales.stream_monthly_sales
    input_dir = write_csv_inputs(awkward_dir, tmp_path, ["daily_sales"])
    assert_same_rows(job(spark, input_dir), run_sql(SQL_BY_JOB[job], awkward_dir))


@pytest.mark.parametrize(
    ("job", "table", "row", "column", "value"),
    [
        (sales.stream_forecast_error, "daily_sales", sale(33, 1, 1, 4.0), "shop_id", 1),
        (
            late_reports.stream_late_arrivals,
            "late_sales",
            (10**6, 10**6, datetime(2023, 11, 1), *sale(3, 1, 1, 4.0)),
            "received_day",
            datetime(2023, 11, 1).date(),
        ),
    ],
)
def test_small_batch_reads_only_affected_buckets(
    spark, tmp_path, job, table, row, column, value
):
    input_path = tmp_path / "in"
    output_path = tmp_path / "out"
    history = {
        "daily_sales": [
            sale(month, shop, 1, 2.0) for month in (32, 33) for shop in range(5)
        ],
        "late_sales": [
            (n, n, datetime(2023, 11, 1 + n), *sale(3, 1, 1, 1.0)) for n in range(5)
        ],
    }
    input_dir = write_inputs(input_path, **history)
    job(spark, input_dir, output_path)
    write_inputs(input_path, **{table: [row]})
    bucketed_dirs = [
        *output_path.glob("streams/*/table"),
        *output_path.glob("streams/*/forecast"),
    ]
    with unreadable(
        file
        for table_dir in bucketed_dirs
        for file in find_files_without_values(table_dir, column, {value})
    ):
        assert_same_rows(
            job(spark, input_dir, output_path), run_sql(SQL_BY_JOB[job], input_dir)
        )


def test_pair_lags_stores_only_forecast_pairs_and_rebuilds_when_they_change(
    spark, tmp_path
):
    input_path = tmp_path / "in"
    output_path = tmp_path / "out"
    sales_rows = [sale(33, 1, 1, 2.0), sale(33, 1, 2, 3.0)]
    input_dir = write_inputs(
        input_path, daily_sales=sales_rows, forecast_pairs=[(7, 1, 1), (8, 9, 9)]
    )
    sales.stream_pair_lags(spark, input_dir, output_path)
    stored_df = spark.read.parquet(*map(str, output_path.rglob("*.parquet")))
    assert {row.id for row in stored_df.collect()} == {7, 8}

    write_inputs(input_path, forecast_pairs=[(9, 1, 2)])
    lags_df = sales.stream_pair_lags(spark, input_dir, output_path).select(
        "id", "target_lag_1"
    )
    assert rows_of(lags_df) == [(7, 2.0), (8, 0.0), (9, 3.0)]
