"""Mean target encoding: represent a shop, item or category by the mean target of its rows.

A window over the key would put an entire shop or category in a single task. Instead, each encoder
builds a small lookup table per key and joins it to the panel's factors. This avoids generating most
panel rows: in each month, an item has one row per shop and a shop has one row per item, and their
target sums are already known.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.defaults import ENCODING_FOLDS, PRIOR
from panelcast.operators.folds import Folds, GridOrder
from panelcast.operators.joins import broadcast_if_small, join_lookup
from panelcast.operators.panel import Panel
from panelcast.runtime import checkpoint, map_concurrently
from panelcast.schemas import (
    FOLD,
    ITEM,
    ITEM_TOTAL,
    MONTH,
    ROW_COUNT,
    SHOP,
    SHOP_TOTAL,
    TARGET,
    encoding_name,
)


def _subtotals(panel: Panel, order: GridOrder, key: str) -> DataFrame:
    """Return partial target sums and row counts, each covering a single key value and month."""
    if key == SHOP:
        monthly_df = panel.shop_months()
        total_col = SHOP_TOTAL
        count_col = "items"
    else:
        monthly_df = panel.item_months()
        total_col = ITEM_TOTAL
        count_col = "shops"
    subtotal_cols = F.col(total_col).alias(TARGET), F.col(count_col).alias(ROW_COUNT)
    return monthly_df.join(order.months(), MONTH).select(key, MONTH, *subtotal_cols)


def _fold_subtotals(
    panel: Panel, order: GridOrder, folds: Folds, key: str
) -> DataFrame:
    """Return subtotals with their fold. Only months with a fold boundary are read row by row."""
    unsplit_df = _subtotals(panel.months(~folds.splits_month()), order, key)
    split_df = folds.rows_of(panel.months(folds.splits_month()))
    return unsplit_df.select(
        key, folds.of_month().alias(FOLD), TARGET, ROW_COUNT
    ).union(split_df.select(key, FOLD, TARGET, F.lit(1)))


def _join_encoding_tables(
    panel: Panel,
    keys: Sequence[str],
    build_lookup: Callable[[str], DataFrame],
    *extra_join_keys: str
) -> Panel:
    def prepare_lookup(key: str) -> DataFrame:
        lookup_df = checkpoint(build_lookup(key))
        # The panel's strips are already partitioned by item, so a broadcast would save no shuffle.
        return (
            lookup_df.hint("shuffle_hash")
            if key == ITEM
            else broadcast_if_small(lookup_df)
        )

    lookup_dfs = map_concurrently(panel.shops.sparkSession, prepare_lookup, keys)
    for key, lookup_df in zip(keys, lookup_dfs, strict=True):
        panel = panel.attach(lookup_df, [key, *extra_join_keys])
    return panel


def encode_by_group_mean(panel: Panel, keys: Sequence[str]) -> DataFrame:
    """Return panel rows with each key's mean target over all rows, including the current row."""
    panel = panel.checkpointed()
    order = GridOrder.of_panel(panel)

    def build_lookup(key: str) -> DataFrame:
        mean = F.sum(TARGET) / F.sum(ROW_COUNT)
        return (
            _subtotals(panel, order, key)
            .groupBy(key)
            .agg(mean.alias(encoding_name(key)))
        )

    return _join_encoding_tables(panel, keys, build_lookup).rows()


def encode_from_past(
    panel: Panel, keys: Sequence[str], prior: float = PRIOR
) -> DataFrame:
    """Return panel rows with each key's mean target over strictly earlier months, or ``prior``."""
    panel = panel.checkpointed()
    order = GridOrder.of_panel(panel)

    def build_lookup(key: str) -> DataFrame:
        past_window = (
            Window.partitionBy(key)
            .orderBy(MONTH)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        mean = F.sum(F.sum(TARGET)).over(past_window) / F.sum(F.sum(ROW_COUNT)).over(
            past_window
        )
        encoding = F.coalesce(mean, F.lit(prior)).alias(encoding_name(key))
        return _subtotals(panel, order, key).groupBy(key, MONTH).agg(encoding)

    return _join_encoding_tables(panel, keys, build_lookup, MONTH).rows()


def _out_of_fold_means(fold_count: int, window: WindowSpec | None = None) -> Column:
    """Aggregate subtotals into an array whose element f is the mean target excluding fold f."""

    def sum_out_of_fold(fold: int, col_name: str) -> Column:
        total = F.sum(F.when(F.col(FOLD) != fold, F.col(col_name)))
        return total if window is None else total.over(window)

    return F.array(
        *(
            sum_out_of_fold(f, TARGET) / sum_out_of_fold(f, ROW_COUNT)
            for f in range(fold_count)
        )
    )


def encode_out_of_fold(
    panel: Panel,
    keys: Sequence[str],
    fold_count: int = ENCODING_FOLDS,
    lags: Sequence[int] = (),
) -> DataFrame:
    """Return panel rows with their ``fold`` and each key's out-of-fold mean target.

    A row's label never leaks into its own encodings. A key that occurs in only one fold falls back
    to the global mean of the other folds. ``lags`` is forwarded to ``Panel.rows``.
    """
    panel = panel.checkpointed()
    order = GridOrder.of_panel(panel)
    folds = order.cut(fold_count)
    agg_exprs = F.sum(TARGET).alias(TARGET), F.sum(ROW_COUNT).alias(ROW_COUNT)

    def aggregate_by_fold(key: str) -> DataFrame:
        return checkpoint(
            _fold_subtotals(panel, order, folds, key).groupBy(key, FOLD).agg(*agg_exprs)
        )

    totals_dfs = map_concurrently(panel.shops.sparkSession, aggregate_by_fold, keys)
    oof_means = _out_of_fold_means(fold_count)
    global_means = F.lit(totals_dfs[0].agg(oof_means).first()[0]).cast("array<double>")
    filled_means = F.zip_with(
        oof_means, global_means, lambda mean, fallback: F.coalesce(mean, fallback)
    )

    def build_lookup(key: str) -> DataFrame:
        return (
            totals_dfs[keys.index(key)]
            .groupBy(key)
            .agg(filled_means.alias(encoding_name(key)))
        )

    encoded_df = folds.rows_of(_join_encoding_tables(panel, keys, build_lookup), lags)
    return encoded_df.withColumns(
        {name: F.get(name, FOLD) for name in map(encoding_name, keys)}
    )


def add_out_of_fold_encodings(
    df: DataFrame,
    keys_by_name: Mapping[str, Sequence[str]],
    fold_count: int = ENCODING_FOLDS,
) -> DataFrame:
    """Add out-of-fold encodings for arbitrary grouping keys to a DataFrame with a ``fold`` column.

    A composite key spanning shop and item belongs to neither panel factor, so this scans the full
    panel rows. They are already partitioned by item, so keys that include the item use a window,
    which needs no shuffle. A lookup table for those keys would grow with the catalog, and joining
    it would shuffle the entire panel.
    """
    oof_means = _out_of_fold_means(fold_count)
    counted_df = df.withColumn(ROW_COUNT, F.lit(1))
    global_means = F.lit(counted_df.agg(oof_means).first()[0]).cast("array<double>")
    encoded_df = counted_df
    for name, keys in keys_by_name.items():
        if ITEM in keys:
            key_window = Window.partitionBy(ITEM, *(key for key in keys if key != ITEM))
            encoded_df = encoded_df.withColumn(
                name, _out_of_fold_means(fold_count, key_window)
            )
        else:
            lookup_df = checkpoint(counted_df.groupBy(*keys).agg(oof_means.alias(name)))
            encoded_df = join_lookup(encoded_df, lookup_df, keys)
        encoded_df = encoded_df.withColumn(
            name, F.coalesce(F.get(name, FOLD), F.get(global_means, FOLD))
        )
    return encoded_df.drop(ROW_COUNT)
