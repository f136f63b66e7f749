"""Historical features per shop-item pair, joined onto the pairs to forecast."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.defaults import LAGS, PRIOR
from panelcast.functions.numbers import null_to_zero
from panelcast.operators.joins import join_lookup
from panelcast.operators.panel import HAS_ROWS, Panel
from panelcast.runtime import checkpoint, materialize, choose_num_partitions
from panelcast.schemas import (
    FORECAST,
    ID,
    ITEM,
    MONTH,
    PAIR_KEYS,
    ROW_COUNT,
    SHOP,
    TARGET,
    columns_like,
    lag_name,
)

IS_FILLED = "is_filled"
MEAN_TARGET = "mean_target"


def forecast_rows(pairs: DataFrame, month: int) -> DataFrame:
    """Convert ``pairs`` to panel rows for the forecast ``month``, with a null target."""
    return pairs.withColumns({MONTH: F.lit(month), TARGET: F.lit(None).cast("double")})


def repartition_by_item(df: DataFrame) -> DataFrame:
    """Repartition a month-partitioned table by item, ahead of aggregating by pair.

    Pairs are unique within a month, so partial aggregation before the shuffle would only widen the
    rows. An item's rows also share most values, so co-locating them improves shuffle compression.
    """
    return df.repartition(choose_num_partitions(df.sparkSession, df.count()), ITEM)


def average_by_pair(
    rows: DataFrame, columns: Sequence[str], *aggregates: Column
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return per-pair means of ``columns`` with any extra ``aggregates``, and the global means.

    The input is scanned once: global means are the per-pair means weighted by non-null counts.
    """
    mean_exprs = [F.avg(column).alias(column) for column in columns]
    counts = F.array(*map(F.count, columns)).alias(ROW_COUNT)
    pair_stats = materialize(
        rows.groupBy(*PAIR_KEYS).agg(*aggregates, *mean_exprs, counts)
    )
    weights = {column: F.col(ROW_COUNT)[i] for i, column in enumerate(columns)}
    global_means = [
        F.try_divide(F.sum(F.col(c) * n), F.sum(n)).alias(c) for c, n in weights.items()
    ]
    # Force a sort-merge join: the files compress so well that Spark would broadcast too many rows.
    return (
        pair_stats.drop(ROW_COUNT).hint("merge"),
        pair_stats.agg(*global_means).first().asDict(),
    )


def average_for_pairs(
    pairs: DataFrame, rows: DataFrame, columns: Sequence[str], *aggregates: Column
) -> tuple[DataFrame, dict[str, float | None]]:
    """Like ``average_by_pair``, but only for items in ``pairs``. Global means still use all rows.

    Use this for ``rows`` from a panel partitioned by item: other items only contribute to the
    global means, which avoids materializing every historical pair.
    """
    mean_exprs = [F.avg(column).alias(column) for column in columns]
    matched_df = rows.join(pairs.select(ITEM).distinct(), ITEM, "left_semi")
    pair_stats = matched_df.groupBy(*PAIR_KEYS).agg(*aggregates, *mean_exprs)
    return pair_stats.hint("merge"), rows.agg(*mean_exprs).first().asDict()


def join_with_defaults(
    pairs: DataFrame, lookup_df: DataFrame, fill: dict[str, float | None]
) -> DataFrame:
    """Left-join ``lookup_df`` to ``pairs``, fill nulls from ``fill`` and flag unmatched pairs."""
    is_unmatched = F.col(IS_FILLED).isNull()
    fill_exprs = {name: F.coalesce(name, F.lit(value)) for name, value in fill.items()}
    joined_df = pairs.join(
        lookup_df.withColumn(IS_FILLED, F.lit(False)), PAIR_KEYS, "left"
    )
    return joined_df.withColumns({**fill_exprs, IS_FILLED: is_unmatched})


def lag_sums(month: int, lags: Sequence[int] = LAGS) -> list[Column]:
    """Build aggregates that sum a pair's daily or monthly targets into lags for ``month``."""
    return [
        null_to_zero(F.sum(F.when(F.col(MONTH) == month - k, F.col(TARGET)))).alias(
            lag_name(k)
        )
        for k in lags
    ]


def pair_lags(
    targets: DataFrame,
    month: int,
    lags: Sequence[int] = LAGS,
    by: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Compute lag features as of ``month`` for pairs with sales in a lag month. Streaming-safe."""
    has_lag_sales = F.col(MONTH).isin([month - k for k in lags]) & (F.col(TARGET) != 0)
    return targets.filter(has_lag_sales).groupBy(*by).agg(*lag_sums(month, lags))


def with_lags(pairs: DataFrame, lags: DataFrame) -> DataFrame:
    """Join the output of ``pair_lags`` to ``pairs``, filling with zero for pairs without sales."""
    defaults = {column: 0.0 for column in lags.columns if column not in PAIR_KEYS}
    return join_with_defaults(pairs, lags, defaults).drop(IS_FILLED)


def transfer_encodings(
    pairs: DataFrame, train: DataFrame, columns: Sequence[str], by_item: bool = False
) -> DataFrame:
    """Add each pair's mean encodings from the training data, falling back to the global means.

    If ``train`` is a panel partitioned by item, set ``by_item`` to group only items in ``pairs``.
    """
    average_fn = partial(average_for_pairs, pairs) if by_item else average_by_pair
    return join_with_defaults(pairs, *average_fn(train, columns))


def unpivot_encodings(
    pairs: DataFrame, encodings: DataFrame, fill: dict[str, float | None]
) -> DataFrame:
    """Unpivot to one row per pair ID and encoding, flagging nulls and filling from ``fill``."""
    encoding_cols = columns_like(encodings.columns)
    long_df = pairs.join(encodings, PAIR_KEYS, "left").unpivot(
        ID, encoding_cols, "column_name", "encoding"
    )
    fill_exprs = (
        F.when(F.col("column_name") == name, fill[name]) for name in encoding_cols
    )
    return long_df.withColumns(
        {
            "encoding": F.coalesce("encoding", *fill_exprs),
            IS_FILLED: F.isnull("encoding"),
        }
    )


def mean_per_pair(panel: Panel) -> DataFrame:
    """Compute each pair's mean target over the months when both its shop and item were active."""
    return (
        panel.rows()
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("panel_months"),
            F.count_if(HAS_ROWS).alias("months_with_rows"),
            F.avg(TARGET).alias(MEAN_TARGET),
        )
    )


def with_mean_forecast(
    pairs: DataFrame, panel: Panel, prior: float = PRIOR
) -> DataFrame:
    """Forecast each pair as its mean in ``panel``, including zeros. Unseen pairs get ``prior``."""
    pair_means = mean_per_pair(panel).select(
        *PAIR_KEYS, F.col(MEAN_TARGET).alias(FORECAST)
    )
    return join_with_defaults(pairs, pair_means, {FORECAST: prior}).drop(IS_FILLED)


def with_coverage(pairs: DataFrame, panel: Panel) -> DataFrame:
    """Add each pair's history coverage ``status`` and its latest panel and sales months."""
    panel = panel.checkpointed()
    last_months = (
        panel.rows()
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max(MONTH).alias("last_panel_month"),
            F.max(F.when(F.col(HAS_ROWS), F.col(MONTH))).alias("last_row_month"),
        )
    )
    df = pairs.join(last_months, PAIR_KEYS, "left")
    for key, active_df in ((SHOP, panel.shop_months()), (ITEM, panel.item_months())):
        known_keys = active_df.select(key, F.lit(True).alias(f"known_{key}")).distinct()
        df = join_lookup(df, checkpoint(known_keys), [key])

    is_known_shop, is_known_item = (
        F.col(f"known_{key}").isNotNull() for key in PAIR_KEYS
    )
    status = (
        F.when(F.col("last_row_month").isNotNull(), "has_rows")
        .when(F.col("last_panel_month").isNotNull(), "grid_only")
        .when(is_known_shop & is_known_item, "never_together")
        .when(is_known_shop, "new_item")
        .when(is_known_item, "new_shop")
        .otherwise("new_both")
    )
    return df.select(
        *pairs.columns, status.alias("status"), "last_panel_month", "last_row_month"
    )
