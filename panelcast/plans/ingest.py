"""Idempotent ingestion jobs for CSV exports. Each file is loaded only once across runs."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.runtime import resolve_output_dir
from panelcast.schemas import LINE_NUMBER
from panelcast.sources.exports import ExportLedger
from panelcast.sources.inputs import read_input


def _load_till_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> ExportLedger:
    ledger = ExportLedger.of_sales(resolve_output_dir(spark, output_dir))
    ledger.load(read_input(spark, input_dir, "sales_files"))
    return ledger


def ingest_sales_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load point-of-sale exports into a typed sales table, quarantining invalid lines."""
    return _load_till_exports(spark, input_dir, output_dir).accepted().drop(LINE_NUMBER)


def sales_file_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the quarantined sales lines that must be resent, with their rejection reasons."""
    return (
        _load_till_exports(spark, input_dir, output_dir).quarantine().drop(LINE_NUMBER)
    )


def ingest_item_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load catalog change files into a typed table, preserving item names exactly."""
    ledger = ExportLedger.of_items(resolve_output_dir(spark, output_dir))
    ledger.load(read_input(spark, input_dir, "item_files"))
    return ledger.accepted().drop(LINE_NUMBER)
