"""Shared pytest fixtures for the Spark session and input data."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelcast.runtime import materialize, create_local_df
from panelcast.schemas import PANEL_KEY_TYPES, DOUBLE, build_schema
from tests import awkward
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose unintended date shifts in jobs.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The root folder of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """The smallest sample dataset."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples) -> str:
    """A 10x larger sample dataset, for behavior that only appears at higher row counts."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small synthetic retail dataset that covers input edge cases."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset in which every input table is empty."""
    return write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward.TABLES, ())
    )


@pytest.fixture(scope="session")
def sample_store(tmp_path_factory) -> str:
    """An output folder in which model tests share the sample data's feature tables."""
    return str(tmp_path_factory.mktemp("store"))


@pytest.fixture(scope="session")
def planted(spark):
    """Synthetic regression data: label = 1 + 2 * x1 + 5 * x2 + Gaussian noise; x3 is constant."""
    rng = random.Random(1)
    rows = []
    for item in range(5000):
        x1, x2 = rng.random(), rng.random()
        rows.append(
            (item % 34, 0, item, x1, x2, 0.1, 1 + 2 * x1 + 5 * x2 + rng.gauss(0, 0.1))
        )
    column_types = dict.fromkeys(["x1", "x2", "x3", "label"], DOUBLE)
    return materialize(
        create_local_df(
            spark, rows, build_schema(PANEL_KEY_TYPES | column_types)
        ).coalesce(1)
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def input_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
