"""Tests for how the feature store derives forecast rows."""

from panelcast.plans.store import FeatureStore
from tests.brute_force import forecast_rows
from tests.support import unreadable


def test_forecast_does_not_scan_train_files_after_fresh_build(
    spark, awkward_dir, tmp_path
):
    store = FeatureStore(spark, awkward_dir, tmp_path)
    store.train()
    with unreadable(tmp_path.glob("features/train/**/*.parquet")):
        assert store.forecast().count() == len(forecast_rows(awkward_dir))
