"""Jobs that turn daily sales into monthly aggregates, panels, lags and validation splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.defaults import ENCODING_FOLDS, FORECAST_MONTH, LAGS, holdout_month
from panelcast.functions.numbers import held_out
from panelcast.operators import monthly
from panelcast.operators.features import SIDE, with_previous_totals
from panelcast.operators.folds import GridOrder, fold_of_index
from panelcast.operators.pairs import forecast_rows, mean_per_pair, pair_lags, with_lags
from panelcast.operators.panel import Panel, sort_panel
from panelcast.schemas import (
    CATEGORY,
    PANEL_KEYS,
    FOLD,
    HELD_OUT,
    ID,
    LAG_COLUMNS,
    MONTH,
    ROW_INDEX,
    SHOP,
    SHOP_TOTAL,
    TARGET,
)
from panelcast.sources.inputs import read_input


def monthly_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum clamped daily units (the target) and units net of returns by month, shop and item."""
    return monthly.monthly_cells(read_input(spark, input_dir, "daily_sales"))


def shop_month_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate clamped units and item counts by shop and month, and join the shop name."""
    totals_df = monthly.shop_totals(monthly_sales(spark, input_dir))
    joined_df = totals_df.join(read_input(spark, input_dir, "shops"), SHOP, "left")
    return joined_df.select(MONTH, SHOP, "shop_name", SHOP_TOTAL, "items_with_rows")


def item_month_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate clamped units and shop counts by item and month."""
    return monthly.item_totals(monthly_sales(spark, input_dir))


def category_month_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate clamped units by category and month. Uncategorized items are grouped under null."""
    targets_df = monthly.daily_targets(read_input(spark, input_dir, "daily_sales"))
    totals_df = monthly.category_totals(
        targets_df, read_input(spark, input_dir, "item_catalog")
    )
    joined_df = totals_df.join(
        read_input(spark, input_dir, "item_categories"), CATEGORY, "left"
    )
    return joined_df.select(
        MONTH, CATEGORY, "item_category_name", "category_month_sales", "items_with_rows"
    )


def dense_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross join each month's active shops and items so models also train on zero-sales rows."""
    return (
        Panel.of(read_input(spark, input_dir, "daily_sales"))
        .rows()
        .select(*PANEL_KEYS, TARGET)
    )


def last_month_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest month's net sales panel, sorted and indexed by shop and item."""
    sales_df = monthly.latest_month_sales(read_input(spark, input_dir, "daily_sales"))
    panel = Panel.of(sales_df, clamped=False).checkpointed()
    indexed_df = GridOrder.of_panel(panel).numbered_rows(panel)
    return sort_panel(indexed_df.select(*PANEL_KEYS, TARGET, ROW_INDEX))


def pair_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average monthly net sales per shop-item pair over the months in which both were active."""
    return mean_per_pair(
        Panel.of(read_input(spark, input_dir, "daily_sales"), clamped=False)
    )


def _read_sales_before(
    spark: SparkSession, input_dir: str, cutoff_month: int
) -> DataFrame:
    return read_input(spark, input_dir, "daily_sales").filter(
        F.col(MONTH) < cutoff_month
    )


def calendar_lags(
    spark: SparkSession, input_dir: str, *, forecast_month: int = FORECAST_MONTH
) -> DataFrame:
    """Return historical and forecast rows with each pair's 1, 2, 3, 6 and 12-month sales lags."""
    sales_df = _read_sales_before(spark, input_dir, forecast_month)
    forecast_df = with_lags(
        forecast_rows(read_input(spark, input_dir, "forecast_pairs"), forecast_month),
        pair_lags(monthly.daily_targets(sales_df), forecast_month),
    )
    combined_df = (
        Panel.of(sales_df).rows(LAGS).unionByName(forecast_df, allowMissingColumns=True)
    )
    return combined_df.select(*PANEL_KEYS, ID, TARGET, *LAG_COLUMNS)


def lagged_month_totals(
    spark: SparkSession, input_dir: str, *, forecast_month: int = FORECAST_MONTH
) -> DataFrame:
    """Add prior-month shop and item totals to historical and forecast rows, avoiding leakage."""
    panel = Panel.of(_read_sales_before(spark, input_dir, forecast_month))
    pairs_df = read_input(spark, input_dir, "forecast_pairs")
    return with_previous_totals(panel, pairs_df, forecast_month)


def contiguous_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Index the panel rows chronologically and split them into five unshuffled folds."""
    panel = Panel.of(read_input(spark, input_dir, "daily_sales")).checkpointed()
    grid_order = GridOrder.of_panel(panel)
    fold_col = fold_of_index(grid_order.row_count, ENCODING_FOLDS)
    return grid_order.numbered_rows(panel).select(
        *PANEL_KEYS, ROW_INDEX, fold_col.alias(FOLD)
    )


def random_holdout_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag a reproducible random 20% of the net sales panel as the holdout set."""
    panel = Panel.of(read_input(spark, input_dir, "daily_sales"), clamped=False)
    return panel.rows().select(
        *PANEL_KEYS, TARGET, held_out(PANEL_KEYS).alias(HELD_OUT)
    )


def time_holdout_split(
    spark: SparkSession, input_dir: str, *, forecast_month: int = FORECAST_MONTH
) -> DataFrame:
    """Hold out the last month of the lagged panel. Lags are computed before the split."""
    lagged_df = Panel.of(_read_sales_before(spark, input_dir, forecast_month)).rows(
        LAGS
    )
    split = F.when(F.col(MONTH) == holdout_month(forecast_month), "holdout").otherwise(
        "train"
    )
    return lagged_df.select(*PANEL_KEYS, split.alias(SIDE), TARGET, *LAG_COLUMNS)
