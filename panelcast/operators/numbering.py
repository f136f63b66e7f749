"""Consecutive row indexing without shuffling all rows into a single partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.runtime import checkpoint, create_local_df
from panelcast.schemas import BIGINT, ROW_INDEX

_PARTITION_ID = "_partition"
_PARTITION_OFFSET = "_shift"


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    name: str = ROW_INDEX,
) -> DataFrame:
    """Add a zero-based row index, ascending by ``order_by``, that restarts per ``within`` group.

    Rows are range-partitioned, sorted and indexed within each partition, then offset by the number
    of preceding rows. Groups may be any size, but their keys must be non-null and low-cardinality,
    such as months: the offset table has one row per partition plus one per group.
    """
    sorted_df = checkpoint(
        df.orderBy(*within, *order_by).withColumns(
            {
                _PARTITION_ID: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    offset_keys = [_PARTITION_ID, *within]
    partition_stats = (
        sorted_df.groupBy(*offset_keys).agg(F.min(name), F.count("*")).collect()
    )

    running_counts = Counter()
    offsets = []
    for partition_id, *group, min_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, *group, running_counts[tuple(group)] - min_id))
        running_counts[tuple(group)] += row_count

    schema = sorted_df.select(*offset_keys).schema.add(_PARTITION_OFFSET, BIGINT)
    return (
        sorted_df.join(
            F.broadcast(create_local_df(df.sparkSession, offsets, schema)), offset_keys
        )
        .withColumn(name, F.col(name) + F.col(_PARTITION_OFFSET))
        .select(*df.columns, name)
    )
