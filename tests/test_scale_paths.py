"""Tests that force the query plans for large or skewed data onto small inputs."""

import re

import pytest
from pyspark.sql import functions as F

from panelcast.operators import folds, joins, panel
from panelcast.operators.numbering import with_row_index
from panelcast.plans import backfill, features, inspection, panels, text
from panelcast.runtime import checkpoint, create_local_df
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    rows_of,
    run_sql,
    settings,
)
from tests.test_results_match_sql import SQL_BY_JOB

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(panel, "SHOPS_PER_BLOCK", 2)
    monkeypatch.setattr(panel, "BROADCAST_SHOP_MONTHS", 0)
    monkeypatch.setattr(folds, "MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "job",
    [
        panels.contiguous_folds,
        panels.lagged_month_totals,
        features.group_mean_encodings,
        features.past_only_encodings,
        features.build_train_features,
        inspection.forecast_pair_coverage,
        text.text_feature_table,
        text.item_term_vectors,
        backfill.late_sales_lag_backfill,
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_results_do_not_depend_on_size_thresholds(spark, awkward_dir, job):
    assert_same_rows(job(spark, awkward_dir), run_sql(SQL_BY_JOB[job], awkward_dir))


@pytest.mark.usefixtures("nothing_is_small")
def test_no_broadcast_above_size_threshold(spark, awkward_dir):
    plan = get_executed_plan(features.derive_train_rows(spark, awkward_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "job", [panels.calendar_lags, features.build_forecast_features]
)
def test_results_match_with_aqe_and_ansi_mode_disabled(spark, awkward_dir, job):
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.ansi.enabled": False}
    ):
        assert_same_rows(job(spark, awkward_dir), run_sql(SQL_BY_JOB[job], awkward_dir))


def test_dense_feature_rows_avoid_shuffles_sorts_and_python_udfs(spark, sample_dir):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = get_executed_plan(features.derive_train_rows(spark, sample_dir))
    downstream_plan, grid_join, _ = plan.partition("BroadcastHashJoin [date_block_num")
    assert grid_join and not re.search("Exchange|Sort|Join|Window", downstream_plan)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_sales_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(panels.time_holdout_split(spark, sample_dir))
    assert "LessThan(date_block_num,34)" in plan and "IsNotNull(item_id)" in plan
    assert "item_price" not in plan and "sale_date" not in plan


def test_tiled_join_distributes_single_key_across_partitions(spark):
    left_df = spark.range(600).select(
        F.lit(1).alias("month"), F.col("id").alias("item")
    )
    right_df = spark.range(90).select(
        F.lit(1).alias("month"), F.col("id").alias("shop")
    )
    grid_df = joins.join_in_tiles(
        checkpoint(left_df), checkpoint(right_df), ["month"], "item", "shop", 16
    )
    assert grid_df.count() == grid_df.distinct().count() == 600 * 90
    assert largest_partition_share(grid_df) < 0.15


@pytest.mark.usefixtures("nothing_is_small")
def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    key = F.when(F.col("id") % 2 == 0, None).otherwise(F.col("id") % 500).alias("key")
    skewed_df = spark.range(40_000, numPartitions=8).select("id", key)
    lookup_df = checkpoint(skewed_df.groupBy("key").count())
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert joined_df.filter("key IS NULL AND count = 20000").count() == 20_000


def test_row_index_restarts_for_groups_that_span_partitions(spark):
    group = F.when(F.col("id") % 10 == 0, "rare").otherwise("hot").alias("group")
    df = spark.range(3000, numPartitions=5).select(group, (-F.col("id")).alias("value"))
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        indexed_df = with_row_index(df, ["value"], within=["group"])
        assert largest_partition_share(indexed_df) < 0.25
        assert [index for *_, index in rows_of(indexed_df)] == [
            *range(2700),
            *range(300),
        ]
