"""Tests for the write, shuffle and memory footprint of dense panel jobs, on synthetic data."""

import gzip
import math

import numpy as np
import pytest

from panelcast import runtime
from panelcast.filesystem import Location
from panelcast.operators import joins, profiling
from panelcast.operators.features import train_features
from panelcast.plans import backfill
from panelcast.plans.store import build_categorized_panel
from panelcast.schemas import PAIR_KEYS
from panelcast.sources.keyed import KeyedTable
from tests.support import get_executed_plan, rows_of, sale, settings, write_inputs


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory) -> str:
    """Write inputs with sparse sales for 20 shops and 200 items over the last three months."""
    sale_keys = (
        np.random.default_rng(3).integers([31, 0, 0], [34, 20, 200], (2000, 3)).tolist()
    )
    return write_inputs(
        tmp_path_factory.mktemp("chain"),
        daily_sales=[sale(*key, 1.0) for key in sale_keys],
        forecast_pairs=[(item, item % 21, item) for item in range(210)],
        item_catalog=[(item, "made up", item % 7) for item in range(200)],
        late_sales=[],
    )


def test_pair_encoding_adds_no_shuffle(spark, chain_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        panel = build_categorized_panel(spark, chain_dir)
        baseline_shuffles, shuffles_with_encoding = (
            get_executed_plan(train_features(panel, encodings)).count(
                "Exchange hashpartitioning"
            )
            for encodings in (None, {"mean_enc_pair": PAIR_KEYS})
        )
    assert shuffles_with_encoding == baseline_shuffles


def test_catalog_sized_tables_are_not_broadcast(spark, chain_dir):
    plan = get_executed_plan(
        train_features(build_categorized_panel(spark, chain_dir).checkpointed())
    )
    assert "BroadcastHashJoin [item_id" not in plan


def test_duplicate_check_repartitions_before_aggregating(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    rows = [
        (key, value)
        for key in range(100)
        for value in (0.0, -0.0, math.nan, -math.nan, None)
    ]
    df = runtime.create_local_df(
        spark, rows + [(None, None)] * 2, "key int, value double"
    )
    report_df = profiling.check_duplicates("repeats", df)
    assert rows_of(report_df) == [("repeats", 502, 201)]
    first_shuffle = get_executed_plan(report_df).rpartition("Exchange")[2]
    assert f"{runtime.choose_num_partitions(spark, 502)}), REPARTITION" in first_shuffle
    assert "Aggregate" not in first_shuffle


def test_lagged_panel_is_written_without_shuffle(
    spark, chain_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        KeyedTable, "_gathered", lambda *_: pytest.fail("The panel was shuffled.")
    )
    assert backfill.late_sales_lag_backfill(spark, chain_dir, tmp_path).isEmpty()
    stored_df = backfill.read_lagged_panel(Location(spark, str(tmp_path)))
    assert stored_df.count() == build_categorized_panel(spark, chain_dir).rows().count()
