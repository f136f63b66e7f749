"""Helpers for applying Python functions to text in Arrow batches of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from panelcast.llm.columns import null_to_empty
from panelcast.llm.workers import prepare_workers


def utf8_bytes(col_name: str = "text") -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return null_to_empty(col_name).cast("binary")


def map_batches(
    df: DataFrame,
    output_col: str,
    return_type: pa.DataType,
    func: Callable,
    *input_cols: Column
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to each batch of ``input_cols`` as Arrow arrays."""

    @F.arrow_udf(from_arrow_type(return_type))
    def batch_udf(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*arrays), return_type)

    prepare_workers(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return df.withColumn(output_col, batch_udf.asNondeterministic()(*input_cols))


def map_rows(
    df: DataFrame,
    output_col: str,
    return_type: pa.DataType,
    func: Callable,
    *input_cols: Column
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to the ``input_cols`` values of each row."""

    def apply_per_row(*arrays: pa.Array) -> list:
        return list(map(func, *(array.to_pylist() for array in arrays)))

    return map_batches(df, output_col, return_type, apply_per_row, *input_cols)


def map_texts(
    docs: DataFrame,
    output_col: str,
    return_type: pa.DataType,
    func: Callable[[bytes], object],
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to the UTF-8 bytes of each row's ``text``."""
    return map_rows(docs, output_col, return_type, func, utf8_bytes())
