"""Set up a Spark session's Python workers for the corpus operators."""

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from panelcast.runtime import create_scratch_dir

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_PACKAGE = "panelcast"

_shipped_to = WeakSet()
_ship_lock = Lock()


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext and limit the Arrow batch size.

    Spark's default batch size suits numeric rows, but text takes several times more memory as
    Python objects. A limit already configured on the session is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path, source in _iter_module_sources(
                resources.files(_PACKAGE), _PACKAGE
            ):
                archive.writestr(path, source)
        scratch_dir = create_scratch_dir(spark)
        zip_file = scratch_dir / f"{scratch_dir.name}.zip"
        zip_file.create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_file.uri)
        _shipped_to.add(spark.sparkContext)
