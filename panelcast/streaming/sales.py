"""Streaming jobs for daily sales and point-of-sale exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.defaults import FORECAST_MONTH, holdout_month
from panelcast.functions.metrics import mean_squared_error
from panelcast.operators.monthly import daily_targets, monthly_cells
from panelcast.operators.pairs import join_with_defaults, pair_lags
from panelcast.operators.panel import Panel
from panelcast.runtime import resolve_output_dir
from panelcast.schemas import (
    BIGINT,
    PANEL_KEYS,
    DOUBLE,
    FORECAST,
    ID,
    ITEM,
    LAG_COLUMNS,
    MONTH,
    NET_UNITS,
    PAIR_KEYS,
    SHOP,
    TARGET,
    build_schema,
)
from panelcast.sources.exports import ExportLedger
from panelcast.sources.inputs import read_input, stream_input
from panelcast.sources.keyed import KeyedTable
from panelcast.sources.versions import get_current_version, is_made_from, new_version
from panelcast.streaming.sinks import (
    upsert_stream,
    upsert_stream_with_report,
    run_stream,
)

PAIR_FORECAST_SCHEMA = build_schema({SHOP: BIGINT, ITEM: BIGINT, FORECAST: DOUBLE})
PAIR_LAGS_SCHEMA = build_schema({ID: BIGINT} | dict.fromkeys(LAG_COLUMNS, DOUBLE))


def stream_monthly_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate daily units by month, shop and item, including late-arriving rows."""
    folder = resolve_output_dir(spark, output_dir) / "streams" / "monthly_sales"
    monthly_sales = monthly_cells(stream_input(spark, input_dir, "daily_sales"))
    table = KeyedTable(
        folder / "table", monthly_sales.schema, PANEL_KEYS, bucket_by=[MONTH]
    )
    return upsert_stream(monthly_sales, table, folder, every)


def stream_pair_lags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forecast_month: int = FORECAST_MONTH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the forecast pairs' lag features from the daily sales stream.

    The table is initialized with zeros for every id. Sales of other pairs are excluded from the
    table and the streaming state, so changing the pairs creates a new version of both and
    reprocesses all sales.
    """
    stream_root = (
        resolve_output_dir(spark, output_dir)
        / "streams"
        / f"pair_lags_{forecast_month}"
    )
    pairs = read_input(spark, input_dir, "forecast_pairs")
    sources = {
        "pairs": str(pairs.agg(F.bit_xor(F.xxhash64(ID, *PAIR_KEYS))).first()[0])
    }
    if not is_made_from(stream_root, sources):
        with new_version(stream_root, sources=sources) as folder:
            initial_lags = pairs.withColumns(dict.fromkeys(LAG_COLUMNS, F.lit(0.0)))
            KeyedTable(folder / "table", PAIR_LAGS_SCHEMA, [ID]).replace(initial_lags)

    folder = get_current_version(stream_root)
    matched_sales = daily_targets(stream_input(spark, input_dir, "daily_sales")).join(
        pairs, PAIR_KEYS
    )
    lags = pair_lags(matched_sales, forecast_month, by=[ID])
    return upsert_stream(
        lags, KeyedTable(folder / "table", PAIR_LAGS_SCHEMA, [ID]), folder, every
    )


def _compute_shop_errors(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    return (
        join_with_defaults(forecast, actuals, {NET_UNITS: 0.0})
        .groupBy(SHOP)
        .agg(
            F.count("*").alias("pair_count"),
            F.sum(FORECAST).alias("forecast_units"),
            F.sum(NET_UNITS).alias("actual_units"),
            F.sqrt(mean_squared_error(NET_UNITS, FORECAST)).alias("rmse"),
        )
    )


def stream_forecast_error(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forecast_month: int = FORECAST_MONTH,
    every: str | None = None,
) -> DataFrame:
    """Track the baseline forecast's error per shop as sales for the holdout month arrive.

    The forecast is computed and stored on the first run; sales that arrive later do not change it.
    Each micro-batch reads and rewrites only the buckets of the shops it contains.
    """
    month = holdout_month(forecast_month)
    folder = (
        resolve_output_dir(spark, output_dir) / "streams" / f"forecast_error_{month}"
    )
    forecast_table = KeyedTable(
        folder / "forecast", PAIR_FORECAST_SCHEMA, PAIR_KEYS, bucket_by=[SHOP]
    )
    if not forecast_table.exists():
        prior_month_sales = read_input(spark, input_dir, "daily_sales").filter(
            F.col(MONTH) == month - 1
        )
        forecast_table.replace(
            Panel.of(prior_month_sales, clamped=False)
            .rows()
            .withColumnRenamed(TARGET, FORECAST)
        )

    sales = stream_input(spark, input_dir, "daily_sales").filter(F.col(MONTH) == month)
    actuals = (
        daily_targets(sales, clamped=False)
        .groupBy(*PAIR_KEYS)
        .agg(F.sum(TARGET).alias(NET_UNITS))
    )
    actuals_table = KeyedTable(
        folder / "table", actuals.schema, PAIR_KEYS, bucket_by=[SHOP]
    )

    def summarize_errors(changes: DataFrame | None) -> DataFrame:
        return _compute_shop_errors(
            forecast_table.read(changes), actuals_table.read(changes)
        )

    report_table = KeyedTable(folder / "report", summarize_errors(None).schema, [SHOP])
    if not report_table.exists():
        report_table.replace(summarize_errors(None))
    return upsert_stream_with_report(
        actuals, actuals_table, summarize_errors, report_table, folder, every
    )


def stream_sales_file_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Ingest each point-of-sale export exactly once as it arrives, and return the load log."""
    output = resolve_output_dir(spark, output_dir)
    ledger = ExportLedger.of_sales(output)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ledger.load(batch_df)

    writer = stream_input(spark, input_dir, "sales_files").writeStream.foreachBatch(
        load_batch
    )
    run_stream(writer, output / "streams" / "till_sales", every)
    return ledger.log()
