"""Test helpers for writing small input directories and comparing results with DuckDB."""

import csv
import gzip
import itertools
import math
import os
import random
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from panelcast.filesystem import Location
from panelcast.schemas import INPUT_SCHEMAS


def sale(month, shop, item, units) -> tuple:
    """Build a ``daily_sales`` row with a null date and price."""
    return None, month, shop, item, None, units


def write_inputs(input_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file of rows to each named table in an input directory."""
    for table, rows in tables.items():
        schema = to_arrow_schema(INPUT_SCHEMAS[table])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = input_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), table_dir / file_name)
    return str(input_dir)


def shuffle_and_split(rows: Sequence, num_splits: int) -> list[list]:
    """Shuffle the rows with a fixed seed and split them into ``num_splits`` lists."""
    shuffled = random.Random(3).sample(rows, len(rows))
    return [shuffled[i::num_splits] for i in range(num_splits)]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def _simulate_crash(folder_name: str, after: int, finishes: bool):
    original_create = Location.create
    commit_counter = itertools.count()

    def create_or_crash(location: Location, *args, **kwargs):
        is_commit_marker = (
            location.name == "_FINISHED" and f"/{folder_name}/" in location.path
        )
        should_crash = is_commit_marker and next(commit_counter) >= after
        if finishes or not should_crash:
            original_create(location, *args, **kwargs)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with (
        patch.object(Location, "create", create_or_crash),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ),
    ):
        yield


def crash_before_commit(folder_name: str, after: int = 0):
    """Crash a job after it writes a version of the named output, but before it commits it."""
    return _simulate_crash(folder_name, after, finishes=False)


def crash_after_commit(folder_name: str):
    """Crash a stream after it commits a version, but before it checkpoints its progress."""
    return _simulate_crash(folder_name, after=0, finishes=True)


def write_csv_inputs(
    input_dir: str, csv_dir: Path, tables: list[str], suffix: str = ".csv"
) -> str:
    """Copy Parquet input tables to CSV files, with their columns in reverse order."""
    for table in tables:
        rows = run_sql(f"FROM {table}", input_dir)
        opener = gzip.open if suffix.endswith(".gz") else open
        with opener(
            csv_dir / f"{table}{suffix}", "wt", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, rows.column_names[::-1], lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows.to_pylist())
    return str(csv_dir)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL with the Parquet tables in ``input_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _sort_key(value) -> tuple:
    if value is None:
        return (2,)
    if isinstance(value, list | tuple):
        return 0, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (0, round(value, 5))
    return 0, value


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        pairs = zip(left, right, strict=False)
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls last."""
    columns = (column.to_pylist() for column in _as_arrow(table).columns)
    return sorted(zip(*columns, strict=True), key=_sort_key)


def to_sorted_pandas(table: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    """Return all rows as a pandas DataFrame sorted by ``sort_cols``."""
    return _as_arrow(table).to_pandas().sort_values(list(sort_cols), ignore_index=True)


def _type_name(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(rows_of(actual), rows_of(expected), strict=True):
        assert _values_match(left, right, tolerance), f"{left} != {right}"


def get_file_mtimes(root: Path) -> dict[Path, int]:
    """Map every file under ``root`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


@contextmanager
def unreadable(files: Iterable[Path]):
    """Temporarily corrupt ``files`` so that any attempt to read them fails."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}
    assert originals

    def rewrite_files(transform) -> None:
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(transform(content))
            os.utime(file, ns=(mtime_ns, mtime_ns))

    try:
        rewrite_files(lambda content: bytes(len(content)))
        yield
    finally:
        rewrite_files(bytes)


def find_files_without_values(root: Path, column: str, values: set) -> list[Path]:
    """List Parquet files under ``root`` whose directory has none of ``values`` in ``column``."""
    column_by_file = {
        file: pq.ParquetFile(file).read([column])[0] for file in root.rglob("*.parquet")
    }
    matching_dirs = {
        file.parent
        for file, array in column_by_file.items()
        if values & set(array.to_pylist())
    }
    return [file for file in column_by_file if file.parent not in matching_dirs]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
