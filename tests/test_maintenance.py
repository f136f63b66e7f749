"""Tests that incremental jobs match a full rebuild across reruns and crashes."""

from panelcast.filesystem import Location
from panelcast.plans import backfill, maintenance, maintenance_sql
from tests.awkward import TABLES
from tests.support import (
    assert_same_rows,
    shuffle_and_split,
    get_file_mtimes,
    find_files_without_values,
    run_sql,
    sale,
    crash_before_commit,
    unreadable,
    write_inputs,
)


def test_monthly_sales_upsert_applies_late_corrections(spark, awkward_dir, tmp_path):
    output_path = tmp_path / "out"
    first_dir, second_dir, third_dir = (
        write_inputs(
            tmp_path / str(n), daily_sales=TABLES["daily_sales"], late_sales=batch
        )
        for n, batch in enumerate(shuffle_and_split(TABLES["late_sales"], 3))
    )
    maintenance.monthly_sales_upsert(spark, first_dir, output_path)
    with crash_before_commit("merged_reports"):
        maintenance.monthly_sales_upsert(spark, second_dir, output_path)
    for input_dir in (second_dir, third_dir, first_dir):
        merged_df = maintenance.monthly_sales_upsert(spark, input_dir, output_path)
    assert_same_rows(
        merged_df, run_sql(maintenance_sql.MERGED_MONTHLY_SALES, awkward_dir)
    )


def test_out_of_order_catalog_file_does_not_overwrite_newer_rows(spark, tmp_path):
    output_path = tmp_path / "out"
    files = TABLES["item_files"]
    input_dir = write_inputs(tmp_path / "in", item_catalog=TABLES["item_catalog"])
    write_inputs(tmp_path / "in", item_files=files[:1])
    maintenance.catalog_upsert(spark, input_dir, output_path)
    write_inputs(tmp_path / "in", item_files=files[1:])
    with crash_before_commit("item_catalog"):
        maintenance.catalog_upsert(spark, input_dir, output_path)
    for _ in range(2):
        merged_df = maintenance.catalog_upsert(spark, input_dir, output_path)
        assert_same_rows(merged_df, run_sql(maintenance_sql.MERGED_CATALOG, input_dir))


def test_appending_months_does_not_rewrite_earlier_partitions(spark, tmp_path):
    output_path = tmp_path / "out"
    sales = TABLES["daily_sales"]
    input_dir = write_inputs(
        tmp_path / "in", daily_sales=[row for row in sales if (row[1] or 0) < 34]
    )
    maintenance.append_month_features(spark, input_dir, output_path)
    mtimes_before = get_file_mtimes(output_path)

    write_inputs(
        tmp_path / "in", daily_sales=[row for row in sales if (row[1] or 0) >= 34]
    )
    maintenance.append_month_features(spark, input_dir, output_path)
    write_inputs(tmp_path / "in", daily_sales=[sale(35, 123, 456, 2.0)])
    stored_df = maintenance.append_month_features(spark, input_dir, output_path)

    assert_same_rows(stored_df, run_sql(maintenance_sql.MONTH_FEATURES, input_dir))
    mtimes_after = get_file_mtimes(output_path)
    assert mtimes_before.items() <= mtimes_after.items()
    written_partitions = {
        path.parent.name
        for path in mtimes_after.keys() - mtimes_before
        if path.suffix == ".parquet"
    }
    assert written_partitions == {"date_block_num=34", "date_block_num=35"}


def test_backfill_reverts_changes_from_superseded_reports(spark, tmp_path):
    output_path = tmp_path / "out"
    late_sales = sorted(TABLES["late_sales"])
    input_dir = write_inputs(tmp_path / "in", daily_sales=TABLES["daily_sales"])
    write_inputs(tmp_path / "in", late_sales=late_sales[:35])
    with crash_before_commit("lagged_panel", after=1):
        backfill.late_sales_lag_backfill(spark, input_dir, output_path)

    for batch in ([], late_sales[35:], []):
        write_inputs(tmp_path / "in", late_sales=batch)
        backfilled_df = backfill.late_sales_lag_backfill(spark, input_dir, output_path)
        stored_df = backfill.read_lagged_panel(Location(spark, str(output_path)))
        assert_same_rows(
            backfilled_df, run_sql(maintenance_sql.REPAIRED_ROWS, input_dir)
        )
        assert_same_rows(stored_df, run_sql(maintenance_sql.REPAIRED_PANEL, input_dir))


def test_incremental_backfill_reads_and_writes_only_required_months(spark, tmp_path):
    input_path = tmp_path / "in"
    output_path = tmp_path / "out"
    input_dir = write_inputs(input_path, **TABLES)
    backfill.late_sales_lag_backfill(spark, input_dir, output_path)
    write_inputs(input_path, late_sales=[(10**6, 10**6, None, *sale(35, 77, 78, 3.0))])

    lag_partitions = {f"date_block_num={35 - lag}" for lag in (0, 1, 2, 3, 6, 12)}
    history_files = output_path.glob("closed_history/*/*/date_block_num=*/*.parquet")
    pruned_files = [
        file for file in history_files if file.parent.name not in lag_partitions
    ]
    pruned_files += find_files_without_values(
        output_path / "lagged_panel", "date_block_num", {35}
    )
    mtimes_before = get_file_mtimes(output_path / "lagged_panel")
    with unreadable([*pruned_files, *input_path.glob("daily_sales.parquet/*")]):
        backfilled_df = backfill.late_sales_lag_backfill(spark, input_dir, output_path)

    assert_same_rows(backfilled_df, run_sql(maintenance_sql.REPAIRED_ROWS, input_dir))
    (patch_file,) = (
        set(output_path.glob("lagged_panel/**/part-*")) - mtimes_before.keys()
    )
    assert {
        row.date_block_num for row in spark.read.parquet(str(patch_file)).collect()
    } == {35}


def test_backfill_rebuilds_when_history_changes(spark, tmp_path):
    input_path = tmp_path / "in"
    late_sales = [(1, 1, None, *sale(0, 1, 1, 1.0))]
    write_inputs(input_path, late_sales=late_sales)
    for expected in (3.0, 5.0):
        input_dir = write_inputs(input_path, daily_sales=[sale(0, 1, 1, 2.0)])
        (row,) = backfill.late_sales_lag_backfill(
            spark, input_dir, tmp_path / "out"
        ).collect()
        assert (row.target, row.action) == (expected, "updated")
