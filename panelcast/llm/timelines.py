"""Skew-resistant next-event lookups and as-of joins.

A window partitioned by key alone would send all rows of a hot key to one task. These operators
partition by key and day instead, and carry values across days using a summary with one row per
key and day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.runtime import materialize

SALT_BUCKETS = 64

_SECONDS_PER_DAY = 86_400


def _epoch_day(time_col: str) -> Column:
    return F.floor(F.unix_seconds(time_col) / _SECONDS_PER_DAY)


def with_next_time(
    events: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add the key's next event time as ``output_col``. Timestamps must be unique per key."""
    with_day = materialize(events.withColumn("_day", _epoch_day(time_col)))
    daily_first = with_day.groupBy(*keys, "_day").agg(F.min(time_col).alias(time_col))
    next_day_time = F.lead(time_col).over(Window.partitionBy(*keys).orderBy("_day"))
    same_day_time = F.lead(time_col).over(
        Window.partitionBy(*keys, "_day").orderBy(time_col)
    )
    return (
        with_day.join(
            daily_first.select(*keys, "_day", next_day_time.alias("_later")),
            [*keys, "_day"],
        )
        .withColumn(output_col, F.coalesce(same_day_time, "_later"))
        .drop("_day", "_later")
    )


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join each probe row to the latest ``event`` for its key at or before its ``time``.

    ``events`` contains the join keys, ``time`` and ``event``. A probe that precedes all events for
    its key gets null. Both inputs are read more than once, so they should be materialized. Probes
    and events are unioned and sorted, so cost scales with the sum of their sizes rather than the
    product. Probes for each key and day are salted into ``salt_buckets`` buckets, and that day's
    events are replicated to each bucket.
    """
    salt = F.pmod(F.xxhash64(*probes.columns), F.lit(salt_buckets))
    salted_probes = probes.withColumns({"_day": _epoch_day("time"), "_lane": salt})
    used_buckets = materialize(salted_probes.select(*keys, "_day", "_lane").distinct())

    event_struct = F.struct("time", "event").alias("_mark")
    event_rows = events.select(*keys, _epoch_day("time").alias("_day"), event_struct)
    day_window = Window.partitionBy(*keys).orderBy("_day")
    prior_days_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_forward = (
        event_rows.unionByName(used_buckets.drop("_lane"), allowMissingColumns=True)
        .groupBy(*keys, "_day")
        .agg(F.max("_mark").alias("_mark"))
        .withColumn("_mark", F.max("_mark").over(prior_days_window))
        .filter(F.isnotnull("_mark"))
    )
    replicated_events = event_rows.unionByName(carried_forward).join(
        used_buckets, [*keys, "_day"]
    )

    is_probe = F.isnull("_mark")
    running_window = (
        Window.partitionBy(*keys, "_day", "_lane")
        .orderBy(F.coalesce("time", "_mark.time"), is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted_probes.unionByName(replicated_events, allowMissingColumns=True)
        .withColumn(
            "event", F.last("_mark", ignorenulls=True).over(running_window)["event"]
        )
        .filter(is_probe)
        .select(*probes.columns, "event")
    )
