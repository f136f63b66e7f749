"""Input table access. Each table is a Parquet or CSV file or directory in the input directory."""

from collections.abc import Sequence
from contextlib import suppress
from functools import lru_cache
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from panelcast.filesystem import Location
from panelcast.functions.numbers import quoted_col
from panelcast.operators.joins import union_all, union_labelled
from panelcast.runtime import materialize
from panelcast.schemas import (
    EXPORT_FILES_SCHEMA,
    FILE_NAME,
    INPUT_SCHEMAS,
    OPTIONAL_INPUT_COLUMNS,
)
from panelcast.sources.csv import (
    conform_to_schema,
    cast_to_declared_type,
    read_as_text,
    read_options,
)
from panelcast.sources.headers import source_file_name

FILES_PER_BATCH = 1000

_SUFFIXES = (".parquet", ".csv", ".csv.gz")

# Common alternative names for these tables. A pair list may also include an id column.
_ALIASES = {
    "daily_sales": ["sales_train"],
    "forecast_pairs": ["test"],
    "item_catalog": ["items"],
    "pair_list": ["forecast_pairs", "test"],
}

_staging_lock = Lock()


def locate_input(spark: SparkSession, input_dir: str, table: str) -> Location:
    """Find ``<table>.parquet``, ``<table>.csv`` or ``<table>.csv.gz``; each may be a directory."""
    base_dir = Location(spark, str(input_dir))
    names = [
        stem + suffix
        for stem in (table, *_ALIASES.get(table, ()))
        for suffix in _SUFFIXES
    ]
    for name in names:
        if (base_dir / name).exists():
            return base_dir / name
    raise FileNotFoundError(
        f"{base_dir.path} has no table {table}; looked for {', '.join(names)}."
    )


def _format_and_options(source: Location, table: str) -> tuple[str, dict[str, object]]:
    if source.name.endswith(".parquet"):
        return "parquet", {}
    if INPUT_SCHEMAS[table] is EXPORT_FILES_SCHEMA:
        return "text", {"wholetext": True}
    return "csv", read_options(INPUT_SCHEMAS[table])


def _apply_input_schema(
    raw_df: DataFrame, file_format: str, source: Location, table: str
) -> DataFrame:
    if file_format == "text":
        return raw_df.select(
            source_file_name().alias(FILE_NAME), F.col("value").alias("content")
        )
    return conform_to_schema(
        raw_df, INPUT_SCHEMAS[table], source.path, OPTIONAL_INPUT_COLUMNS
    )


def _scan_source(source: Location, table: str) -> list[DataFrame]:
    file_format, options = _format_and_options(source, table)
    if file_format == "csv":
        return read_as_text(source, INPUT_SCHEMAS[table])
    return [source.spark.read.options(**options).load(source.path, file_format)]


def _read(source: Location, table: str) -> DataFrame:
    file_format, _ = _format_and_options(source, table)
    return union_all(
        [
            _apply_input_schema(df, file_format, source, table)
            for df in _scan_source(source, table)
        ]
    )


def get_input_versions(
    spark: SparkSession, input_dir: str, tables: Sequence[str]
) -> dict[str, str]:
    """Return a digest of file paths, sizes and modification times for each table that exists."""
    listings = {}
    for table in tables:
        with suppress(FileNotFoundError):
            path = locate_input(spark, input_dir, table).path
            listings[table] = spark.read.load(
                path, "binaryFile", recursiveFileLookup=True
            )
    if not listings:
        return {}
    digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    digests = union_labelled(listings, "table").groupBy("table").agg(digest).collect()
    return dict.fromkeys(listings, "") | dict(digests)


def write_inputs(target_dir: Location, **tables: DataFrame) -> None:
    """Write ``tables`` as Parquet so jobs that need only those can use ``target_dir`` as input."""
    for table, df in tables.items():
        df.select(*INPUT_SCHEMAS[table].names).write.parquet(
            (target_dir / f"{table}.parquet").path
        )


def validate_inputs(spark: SparkSession, input_dir: str, tables: Sequence[str]) -> None:
    """Fail fast if a table or required column is missing, reading only headers."""
    for table in tables:
        _read(locate_input(spark, input_dir, table), table)


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema.

    For ``sales_files`` and ``item_files``, a ``.csv`` directory contains the raw export files. Gzip
    and multiline CSV files are not splittable, so they are staged as scratch Parquet once per
    application to allow parallel reads.
    """
    source = locate_input(spark, input_dir, table)
    if source.name.endswith(".gz") or _format_and_options(source, table)[1].get(
        "multiLine"
    ):
        with _staging_lock:
            return _stage_input(
                source, table, get_input_versions(spark, input_dir, [table])[table]
            )
    return _read(source, table)


@lru_cache(maxsize=64)
def _stage_input(source: Location, table: str, _version: str) -> DataFrame:
    df = _read(source, table)
    parallelism = source.spark.sparkContext.defaultParallelism
    return materialize(
        df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df
    )


def read_as_stored(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its original columns, casting those in the declared schema."""
    source = locate_input(spark, input_dir, table)
    declared_schema = INPUT_SCHEMAS[table]
    raw_df = union_all(_scan_source(source, table), allow_missing=True)

    def cast_if_declared(field: StructField) -> Column:
        if field.name.lower() not in declared_schema.names:
            return quoted_col(field.name)
        return cast_to_declared_type(
            field, declared_schema[field.name.lower()], source.path
        ).alias(field.name)

    return raw_df.select(*map(cast_if_declared, raw_df.schema))


def stream_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream an input table with its declared schema, ingesting new files as they arrive.

    A Parquet directory may start empty. A CSV directory needs a file to determine the column order.
    """
    source = locate_input(spark, input_dir, table)
    file_format, options = _format_and_options(source, table)
    if not source.is_empty():
        validate_inputs(spark, input_dir, [table])
    reader = spark.readStream.options(**options, maxFilesPerTrigger=FILES_PER_BATCH)
    if file_format == "parquet":
        reader = reader.schema(INPUT_SCHEMAS[table])
    elif file_format == "csv":
        reader = reader.schema(spark.read.options(**options).csv(source.path).schema)
    # File streams require a directory or glob, so use a glob to match a single-file table.
    glob_pattern = Location(spark, str(input_dir)) / f"{{{source.name}}}"
    raw_df = reader.load(
        (source if source.is_folder() else glob_pattern).path, file_format
    )
    return _apply_input_schema(raw_df, file_format, source, table)
