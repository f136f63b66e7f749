"""Monthly aggregates of daily sales. Results are sparse: keys without sales rows are omitted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import daily_target_units
from panelcast.schemas import (
    CATEGORY,
    PANEL_KEYS,
    ITEM,
    ITEM_TOTAL,
    MONTH,
    NET_UNITS,
    ROW_COUNT,
    SHOP,
    SHOP_TOTAL,
    TARGET,
    UNITS,
)


def filter_non_null_keys(sales: DataFrame) -> DataFrame:
    """Drop rows with a null month, shop or item. Unlike ``dropna``, allows predicate pushdown."""
    has_month, has_shop, has_item = (F.col(key).isNotNull() for key in PANEL_KEYS)
    return sales.filter(has_month & has_shop & has_item)


def daily_targets(sales: DataFrame, clamped: bool = True) -> DataFrame:
    """Return each sales row's panel keys and its contribution to the monthly ``target``."""
    return filter_non_null_keys(sales).select(
        *PANEL_KEYS, daily_target_units(F.col(UNITS), clamped).alias(TARGET)
    )


def latest_month(sales: DataFrame) -> int | None:
    """Return the latest month among sales rows with non-null keys."""
    return filter_non_null_keys(sales).agg(F.max(MONTH)).first()[0]


def latest_month_sales(sales: DataFrame) -> DataFrame:
    """Return the latest month's sales, filtering on a literal to allow predicate pushdown."""
    return sales.filter(F.col(MONTH) == latest_month(sales))


def monthly_cells(sales: DataFrame) -> DataFrame:
    """Compute clamped ``target``, ``net_units`` and ``row_count`` by panel key. Streaming-safe."""
    units = F.col(UNITS)
    return (
        filter_non_null_keys(sales)
        .groupBy(*PANEL_KEYS)
        .agg(
            F.sum(daily_target_units(units, clamped=True)).alias(TARGET),
            F.sum(daily_target_units(units, clamped=False)).alias(NET_UNITS),
            F.count("*").alias(ROW_COUNT),
        )
    )


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each item's category, or null for items missing from the catalog."""
    return df.join(catalog.select(ITEM, CATEGORY), ITEM, "left")


def _roll_up(
    df: DataFrame, keys: Sequence[str], value_col: str, total_col: str, count_col: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(value_col).alias(total_col), F.count("*").alias(count_col)
    )


def shop_totals(monthly_sales: DataFrame) -> DataFrame:
    """Sum the target and count the items with sales rows for each shop and month."""
    return _roll_up(monthly_sales, [MONTH, SHOP], TARGET, SHOP_TOTAL, "items_with_rows")


def item_totals(monthly_sales: DataFrame) -> DataFrame:
    """Sum the target and count the shops with sales rows for each item and month."""
    return _roll_up(monthly_sales, [MONTH, ITEM], TARGET, ITEM_TOTAL, "shops_with_rows")


def category_totals(targets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum the target by category and month, pre-aggregating by item to avoid join skew."""
    item_months = targets.groupBy(MONTH, ITEM).agg(F.sum(TARGET).alias(TARGET))
    return _roll_up(
        with_category(item_months, catalog),
        [MONTH, CATEGORY],
        TARGET,
        "category_month_sales",
        "items_with_rows",
    )
