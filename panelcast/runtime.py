"""Spark session setup, shared scratch storage, checkpointing and concurrent job submission."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from panelcast.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK = 1_000_000
MAX_CONCURRENT_JOBS = 8

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(name: str) -> SparkSession:
    """Build the CLI's Spark session. Master, memory and shuffle partitions come from spark-submit.

    Streaming state never expires because late-arriving sales are always counted, so it is kept in
    RocksDB rather than on the heap.
    """
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is created and
    deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scratch_dir = get_shared_dir(spark) / f"panelcast-{uuid.uuid4().hex}"
    scratch_dir.create_temporary_folder()
    return scratch_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location of ``output_dir``, or a new scratch directory if it is None."""
    return (
        create_scratch_dir(spark)
        if output_dir is None
        else Location(spark, str(output_dir))
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving partitions and their row order."""
    get_shared_dir(rows.sparkSession)
    # Re-alias the columns so the result can be joined to its source when AQE is disabled.
    return rows.toDF(*rows.columns).checkpoint()


def materialize(
    rows: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as scratch Parquet, giving Spark size statistics and splittable scans."""
    path = (create_scratch_dir(rows.sparkSession) / "rows").path
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def choose_num_partitions(spark: SparkSession, rows: int, least_rows: int = 1) -> int:
    """Scale the partition count with ``rows``, using all cores if each gets ``least_rows`` rows."""
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // least_rows)
    return max(2, usable_cores, math.ceil(rows / ROWS_PER_TASK))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as coefficients, without Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool so that their Spark jobs run concurrently.

    Iterative fits are long chains of short jobs, which leave most cores idle when run sequentially.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
