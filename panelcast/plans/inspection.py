"""Profiling and data quality jobs for the raw inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.defaults import FORECAST_MONTH, UNITS_RANGE
from panelcast.functions.numbers import nan_to_null
from panelcast.operators import profiling
from panelcast.operators.joins import union_all, union_labelled
from panelcast.operators.pairs import with_coverage
from panelcast.operators.panel import Panel
from panelcast.schemas import (
    CATEGORY,
    PANEL_KEYS,
    ITEM,
    MONTH,
    PAIR_KEYS,
    PRICE,
    SALE_DATE,
    SHOP,
    UNITS,
)
from panelcast.sources.inputs import locate_input, read_as_stored, read_input
from panelcast.sources.untyped import UntypedFiles

PROFILED_TABLES = (
    "daily_sales",
    "forecast_pairs",
    "item_catalog",
    "shops",
    "item_categories",
)
EXPORT_TABLES = ("sales_files", "item_files")


def input_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report row count, type and missing count for each stored column of the five main inputs."""
    profiles = {
        table: profiling.profile_columns(read_as_stored(spark, input_dir, table))
        for table in PROFILED_TABLES
    }
    return union_labelled(profiles, "table_name")


def csv_schema_profile(
    spark: SparkSession, input_dir: str, *, tables: Sequence[str] = EXPORT_TABLES
) -> DataFrame:
    """Report inferred type, row count and missing count for each column of every export file.

    No schema is enforced, so extra, misnamed and mistyped columns are visible. ``tables`` may name
    any CSV file or subdirectory in the input directory.
    """

    def load_untyped_files(table: str) -> UntypedFiles:
        source = locate_input(spark, input_dir, table)
        if source.name.endswith(".parquet"):
            return UntypedFiles.of_contents(read_input(spark, input_dir, table))
        return UntypedFiles.of_folder(source)

    return union_labelled(
        {table: load_untyped_files(table).profile() for table in tables}, "table_name"
    )


def input_integrity_report(
    spark: SparkSession, input_dir: str, *, forecast_month: int = FORECAST_MONTH
) -> DataFrame:
    """Count the input rows that violate each data quality assumption of the forecast.

    Other jobs silently skip, clamp or keep these rows; this report shows how many are affected.
    """
    sales, pairs, catalog, shops, categories = (
        read_input(spark, input_dir, table) for table in PROFILED_TABLES
    )
    units = nan_to_null(F.col(UNITS))
    min_units, max_units = UNITS_RANGE
    sales_violations = {
        "sales_null_key": F.col(MONTH).isNull()
        | F.col(SHOP).isNull()
        | F.col(ITEM).isNull(),
        "sales_missing_count": units.isNull(),
        "sales_negative_count": units < min_units,
        f"sales_count_above_{max_units:g}": units > max_units,
        "sales_month_outside": ~F.col(MONTH).between(0, forecast_month - 1),
    }
    return union_all(
        [
            profiling.check_rows(sales, sales_violations),
            profiling.check_duplicates("sales_repeated_row", sales),
            profiling.check_foreign_key("sales_unknown_shop", sales, shops, SHOP),
            profiling.check_foreign_key("sales_unknown_item", sales, catalog, ITEM),
            profiling.check_foreign_key("pairs_unknown_shop", pairs, shops, SHOP),
            profiling.check_foreign_key("pairs_unknown_item", pairs, catalog, ITEM),
            profiling.check_rows(
                catalog, {"catalog_null_category": F.col(CATEGORY).isNull()}
            ),
            profiling.check_foreign_key(
                "catalog_unknown_category", catalog, categories, CATEGORY
            ),
        ]
    )


def missing_values_per_row(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add a count of null or NaN values to each sales row to identify incomplete records."""
    return profiling.with_missing_count(read_input(spark, input_dir, "daily_sales"))


def sales_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first ten sales rows in a deterministic order, independent of storage layout."""
    sales = read_input(spark, input_dir, "daily_sales")
    return profiling.preview(sales, [*PANEL_KEYS, SALE_DATE, PRICE, UNITS])


def grid_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the panel's exact size and density per month without materializing it."""
    return profiling.measure_grids(read_input(spark, input_dir, "daily_sales"))


def activity_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report when each shop and item was active. Inactive months have no panel rows and lag as 0."""
    return profiling.measure_activity(read_input(spark, input_dir, "daily_sales"))


def approx_grid_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the panel's size per month to within a few percent in a single scan."""
    return profiling.estimate_grids(read_input(spark, input_dir, "daily_sales"))


def approx_units_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of daily and monthly units to show the effect of clamping."""
    return profiling.estimate_unit_quantiles(
        read_input(spark, input_dir, "daily_sales")
    )


def forecast_pair_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which forecast pairs have history and which fall back to priors and averages."""
    panel = Panel.of(read_input(spark, input_dir, "daily_sales"))
    return with_coverage(read_input(spark, input_dir, "forecast_pairs"), panel).drop(
        *PAIR_KEYS
    )
