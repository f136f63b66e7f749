"""Tests that forecast rows are built without materializing all historical pairs (synthetic data)."""

import numpy as np
import pytest

from panelcast.operators import pairs
from panelcast.plans import features
from panelcast.plans.store import derive_forecast_rows
from tests.support import assert_same_rows, sale, write_inputs


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory) -> str:
    """Write sales for 50 items, and forecast pairs for five of them, a new item and a new shop."""
    sale_keys = (
        np.random.default_rng(3).integers([31, 0, 0], [34, 6, 50], (400, 3)).tolist()
    )
    return write_inputs(
        tmp_path_factory.mktemp("chain"),
        daily_sales=[sale(*key, 1.0) for key in sale_keys],
        forecast_pairs=[(n, n % 7, 45 + n % 6) for n in range(50)],
        item_catalog=[(item, "made up", item % 7) for item in range(50)],
    )


def forbid_materializing_pairs(monkeypatch) -> None:
    monkeypatch.setattr(
        pairs, "materialize", lambda *_: pytest.fail("All pairs were stored.")
    )


def test_forecast_features_do_not_materialize_all_pairs(spark, chain_dir, monkeypatch):
    with monkeypatch.context() as patcher:
        forbid_materializing_pairs(patcher)
        datasets = features._build_train_and_forecast(spark, chain_dir, 34)
    assert_same_rows(
        datasets["forecast"], derive_forecast_rows(datasets["train"], chain_dir, 34)
    )
