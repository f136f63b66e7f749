"""Streaming jobs for sales reports that arrive after their month has closed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.changes import current_reports
from panelcast.runtime import resolve_output_dir
from panelcast.schemas import MONTH, REPORT, SALE_DATE
from panelcast.sources.inputs import stream_input
from panelcast.sources.keyed import KeyedTable
from panelcast.streaming.sinks import upsert_stream, upsert_stream_with_report

RECEIVED_DAY = "received_day"


def stream_late_sales_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Upsert each report's latest version, handling out-of-order duplicates and corrections."""
    folder = resolve_output_dir(spark, output_dir) / "streams" / "late_reports"
    reports = current_reports(stream_input(spark, input_dir, "late_sales"))
    table = KeyedTable(folder / "table", reports.schema, [REPORT])
    return upsert_stream(reports, table, folder, every)


def _aggregate_daily_arrivals(report_stats: DataFrame) -> DataFrame:
    return report_stats.groupBy(RECEIVED_DAY, MONTH).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("reports"),
        F.max("max_delay_days").alias("max_delay_days"),
    )


def stream_late_arrivals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Track daily late-arrival counts and delays per sales month to identify months to rebuild.

    State is keyed by report, so a high-volume day is spread across tasks and reports are counted
    exactly once. Each micro-batch reads and rewrites only the buckets of the days it contains.
    """
    folder = resolve_output_dir(spark, output_dir) / "streams" / "late_arrivals"
    key_columns = [RECEIVED_DAY, MONTH, REPORT]
    report_stats = (
        stream_input(spark, input_dir, "late_sales")
        .withColumn(RECEIVED_DAY, F.col("received_at").cast("date"))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("deliveries"),
            F.max(F.datediff(RECEIVED_DAY, SALE_DATE)).alias("max_delay_days"),
        )
    )
    table = KeyedTable(
        folder / "table", report_stats.schema, key_columns, bucket_by=[RECEIVED_DAY]
    )

    def summarize_arrivals(changes: DataFrame | None) -> DataFrame:
        return _aggregate_daily_arrivals(table.read(changes))

    report_table = KeyedTable(
        folder / "report", summarize_arrivals(None).schema, [RECEIVED_DAY, MONTH]
    )
    return upsert_stream_with_report(
        report_stats, table, summarize_arrivals, report_table, folder, every
    )
