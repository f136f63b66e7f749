"""Unions, and joins on low-cardinality or skewed keys such as month, shop, category or term."""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

BROADCAST_BYTES = 32 << 20

_SLOT_BYTES = 8

# Tiles are hash-partitioned, so each task needs several for the load to be balanced.
_TILES_PER_TASK = 4


def union_all(tables: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union ``tables`` by column name. With ``allow_missing``, missing columns are null."""
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=allow_missing), tables
    )


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``tables``, adding each source name as ``label_col``. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return union_all(labelled_dfs, allow_missing=True)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, ArrayType):
        total = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return F.coalesce(total, slot_bytes)
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot_bytes,
        )
    if isinstance(kind, AtomicType):
        return slot_bytes
    raise TypeError(f"Cannot measure values of type {kind.simpleString()}.")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed DataFrame if its estimated size is small.

    A larger one feeds the shuffle join directly, which lets Spark split skewed partitions.
    """
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a stored lookup table with one row per key to ``df``, whose keys may be skewed."""
    return join_null_safe(df, broadcast_if_small(lookup_df), keys, "left")


def _tile_id(keys: Sequence[str], num_tiles: int) -> Column:
    return F.pmod(F.hash(*keys), F.lit(num_tiles))


def _explode_tile_ids(num_tiles: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    tasks: int,
) -> DataFrame:
    """Run a salted many-to-many inner join that distributes each key's matches across all tasks.

    Each key's cross product is split into a grid of tiles by hashing the two ID columns. An input
    row is replicated along one grid axis, so replication grows only as ``sqrt(tasks)``.
    """
    num_salts = math.ceil(math.sqrt(_TILES_PER_TASK * tasks))
    salted_keys = [*keys, "_tile_x", "_tile_y"]
    left = left.withColumns(
        {
            "_tile_x": _tile_id([left_id], num_salts),
            "_tile_y": _explode_tile_ids(num_salts),
        }
    )
    right = right.withColumns(
        {
            "_tile_x": _explode_tile_ids(num_salts),
            "_tile_y": _tile_id([right_id], num_salts),
        }
    )
    return (
        left.repartition(tasks, *salted_keys)
        .join(right.repartition(tasks, *salted_keys).hint("merge"), salted_keys)
        .drop("_tile_x", "_tile_y")
    )
