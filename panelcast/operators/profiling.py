"""Data profiling, integrity checks and size estimates for exploratory analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import is_missing, nan_to_null
from panelcast.operators.joins import union_all
from panelcast.operators.monthly import filter_non_null_keys, monthly_cells
from panelcast.runtime import choose_num_partitions
from panelcast.schemas import (
    PANEL_KEYS,
    ITEM,
    MONTH,
    NET_UNITS,
    ROW_COUNT,
    ROW_INDEX,
    SHOP,
    UNITS,
)

PER_MILLES = (1, 10, 250, 500, 750, 900, 990, 999)

# Theta sketches are exact up to 2^14 values and have a standard error of 0.8% beyond.
_SKETCH_LOG_SIZE = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Aggregate in a single pass and return one row per struct, even if ``df`` is empty."""
    return df.agg(F.array(*agg_structs).alias("records")).select(F.inline("records"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, the number of columns of that type, and row and missing counts."""
    dtypes = [dtype for _, dtype in df.dtypes]
    agg_structs = [
        _named_struct(
            column_name=F.lit(field.name),
            data_type=F.lit(dtype),
            columns_of_type=F.lit(dtypes.count(dtype)),
            row_count=F.count("*"),
            missing_count=F.count_if(is_missing(field)),
        )
        for field, dtype in zip(df.schema, dtypes, strict=True)
    ]
    return _aggregate_to_rows(df, agg_structs)


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, mean, population standard deviation, min and max per numeric column."""
    agg_structs = [
        _named_struct(
            column_name=F.lit(column),
            value_count=F.count(column),
            missing_count=F.count("*") - F.count(column),
            mean_value=F.avg(column),
            std_value=F.stddev_pop(column),
            min_value=F.min(column),
            max_value=F.max(column),
        )
        for column in columns
    ]
    return _aggregate_to_rows(df, agg_structs)


def with_missing_count(df: DataFrame) -> DataFrame:
    """Add each row's number of null or NaN values."""
    missing_count = sum(is_missing(field).cast("int") for field in df.schema)
    return df.withColumn("missing_count", missing_count)


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows with an index, nulls last, using a per-partition top-N."""
    top_df = df.orderBy(*map(F.asc_nulls_last, order_by)).limit(num_rows)
    # The limit produces a single sorted partition, so these IDs are consecutive from 0.
    return top_df.select(
        F.monotonically_increasing_id().cast("int").alias(ROW_INDEX), "*"
    )


def _check_result(name: str, checked_rows: Column, violations: Column) -> Column:
    return _named_struct(
        check_name=F.lit(name),
        checked_rows=F.coalesce(checked_rows, F.lit(0)),
        violations=F.coalesce(violations, F.lit(0)),
    )


def check_rows(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Count the checked rows and the matching rows for each named violation condition."""
    checks = [
        _check_result(name, F.count("*"), F.count_if(condition))
        for name, condition in violations.items()
    ]
    return _aggregate_to_rows(df, checks)


def check_duplicates(name: str, df: DataFrame) -> DataFrame:
    """Count exact duplicate rows, excluding the first occurrence of each.

    Nearly all rows are unique, so the aggregation holds a task's entire input in memory. Rows are
    therefore hash-partitioned first, with the partition count based on the row count.
    """
    num_partitions = choose_num_partitions(df.sparkSession, df.count())
    hashed_df = df.withColumn(
        "_task", F.pmod(F.hash(*df.columns), F.lit(num_partitions))
    )
    row_counts = (
        hashed_df.repartitionById(num_partitions, "_task")
        .groupBy(*hashed_df.columns)
        .count()
    )
    return _aggregate_to_rows(
        row_counts, [_check_result(name, F.sum("count"), F.sum(F.col("count") - 1))]
    )


def check_foreign_key(
    name: str, df: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Count rows whose non-null ``key`` is missing from ``reference_df``, joining each key once."""
    key_counts = df.groupBy(key).count()
    joined_df = key_counts.join(
        reference_df.select(key, F.lit(True).alias("listed")), key, "left"
    )
    orphan_count = F.when(
        F.col(key).isNotNull() & F.col("listed").isNull(), F.col("count")
    )
    return _aggregate_to_rows(
        joined_df, [_check_result(name, F.sum("count"), F.sum(orphan_count))]
    )


def measure_grids(sales: DataFrame) -> DataFrame:
    """Compute each month's exact grid size and density without building the grid."""
    distinct_keys = filter_non_null_keys(sales).select(*PANEL_KEYS).distinct()
    group_counts = distinct_keys.groupingSets(
        [[MONTH, SHOP], [MONTH, ITEM]], *PANEL_KEYS
    ).count()
    num_shops = F.count(SHOP)
    num_items = F.count(ITEM)
    filled_cells = F.sum(F.when(F.col(SHOP).isNotNull(), F.col("count")))
    return group_counts.groupBy(MONTH).agg(
        num_shops.alias("active_shops"),
        num_items.alias("active_items"),
        (num_shops * num_items).alias("grid_rows"),
        filled_cells.alias("filled_cells"),
        (filled_cells / (num_shops * num_items)).alias("density"),
    )


def measure_activity(sales: DataFrame) -> DataFrame:
    """Return first and last active months, and active and skipped counts, per shop and per item."""
    id_cols = [F.col(SHOP).alias("shop"), F.col(ITEM).alias("item")]
    active_df = (
        filter_non_null_keys(sales)
        .unpivot(MONTH, id_cols, "kind", "member_id")
        .distinct()
    )
    first_month = F.min(MONTH)
    last_month = F.max(MONTH)
    active_months = F.count("*")
    return active_df.groupBy("kind", "member_id").agg(
        first_month.alias("first_month"),
        last_month.alias("last_month"),
        active_months.alias("active_months"),
        (last_month.cast("bigint") - first_month + 1 - active_months).alias(
            "skipped_months"
        ),
    )


def estimate_grids(sales: DataFrame) -> DataFrame:
    """Estimate each month's grid size with theta sketches, in one scan without shuffling rows."""

    def approx_distinct(value: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(value, _SKETCH_LOG_SIZE))

    return (
        filter_non_null_keys(sales)
        .groupBy(MONTH)
        .agg(
            F.count("*").alias(ROW_COUNT),
            approx_distinct(F.col(SHOP)).alias("active_shops"),
            approx_distinct(F.col(ITEM)).alias("active_items"),
            approx_distinct(F.xxhash64(SHOP, ITEM)).alias("filled_cells"),
        )
        .withColumn("grid_rows", F.col("active_shops") * F.col("active_items"))
    )


def estimate_unit_quantiles(
    sales: DataFrame, per_milles: Sequence[int] = PER_MILLES
) -> DataFrame:
    """Estimate unclamped unit quantiles per sales row (``daily``) and panel key (``monthly``)."""
    units_by_grain = {
        "daily": filter_non_null_keys(sales).select(
            nan_to_null(F.col(UNITS)).alias("units")
        ),
        "monthly": monthly_cells(sales).select(F.col(NET_UNITS).alias("units")),
    }
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    summaries = [
        units_df.agg(
            F.lit(grain).alias("grain"),
            F.lit(list(per_milles)).alias("per_mille"),
            F.count("units").alias("value_count"),
            F.percentile_approx("units", probabilities, _QUANTILE_ACCURACY).alias(
                "units"
            ),
        )
        for grain, units_df in units_by_grain.items()
    ]
    return (
        union_all(summaries)
        .select("grain", "value_count", F.inline(F.arrays_zip("per_mille", "units")))
        .select("grain", "per_mille", "value_count", "units")
    )
