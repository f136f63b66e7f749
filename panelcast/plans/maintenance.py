"""Jobs that update stored tables incrementally.

Each job creates its table if it is missing from the output directory, then applies the changes.
All jobs are idempotent and safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.defaults import LAGS
from panelcast.operators import changes
from panelcast.operators.changes import ACTION, CELL_SUMS, KEPT
from panelcast.operators.monthly import filter_non_null_keys
from panelcast.operators.pairs import pair_lags, with_lags
from panelcast.operators.panel import Panel
from panelcast.runtime import checkpoint, resolve_output_dir
from panelcast.schemas import (
    BIGINT,
    PANEL_KEYS,
    PANEL_KEY_TYPES,
    DELIVERY,
    DOUBLE,
    INPUT_SCHEMAS,
    ITEM,
    ITEM_TOTAL,
    LAG_COLUMNS,
    MONTH,
    NET_UNITS,
    REPORT,
    ROW_COUNT,
    SALE_TYPES,
    SHOP_TOTAL,
    TARGET,
    build_schema,
)
from panelcast.sources.exports import ExportLedger
from panelcast.sources.inputs import read_input
from panelcast.sources.keyed import KeyedTable
from panelcast.sources.tables import MonthlyTable

_SUM_TYPES = {TARGET: DOUBLE, NET_UNITS: DOUBLE, ROW_COUNT: BIGINT}

MONTHLY_TOTALS_SCHEMA = build_schema(
    PANEL_KEY_TYPES
    | _SUM_TYPES
    | {changes.closed_name(name): data_type for name, data_type in _SUM_TYPES.items()}
)
MERGED_REPORTS_SCHEMA = build_schema({REPORT: BIGINT, DELIVERY: BIGINT} | SALE_TYPES)
MONTH_FEATURES_SCHEMA = build_schema(
    PANEL_KEY_TYPES
    | dict.fromkeys([TARGET, SHOP_TOTAL, ITEM_TOTAL, *LAG_COLUMNS], DOUBLE)
)


def merge_late_reports(
    totals: KeyedTable, ledger: KeyedTable, deliveries: DataFrame
) -> None:
    """Upsert ``totals`` from ``deliveries``, which may duplicate or correct earlier reports.

    ``ledger`` tracks the reports already merged, so a corrected report is also retracted from its
    previous cell. The ledger is written last, so an interrupted merge can be retried safely.
    """
    merged_reports = ledger.read()
    deliveries = deliveries.select(*merged_reports.columns)
    incoming_ids = deliveries.select(REPORT).distinct()
    report_versions = deliveries.unionByName(
        merged_reports.join(incoming_ids, REPORT, "left_semi")
    )
    latest_reports = checkpoint(
        changes.current_reports(report_versions).select(*merged_reports.columns)
    )
    all_reports = merged_reports.join(latest_reports, REPORT, "left_anti").unionByName(
        latest_reports
    )
    totals.upsert(
        changes.restate_totals(
            totals.read(near=report_versions), all_reports, touching=report_versions
        )
    )
    ledger.upsert(latest_reports)


def monthly_sales_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late and corrected sales reports into the stored monthly totals."""
    output_root = resolve_output_dir(spark, output_dir)
    totals = KeyedTable(
        output_root / "monthly_totals",
        MONTHLY_TOTALS_SCHEMA,
        PANEL_KEYS,
        bucket_by=[MONTH],
    )
    if not totals.exists():
        totals.replace(
            changes.closed_totals(read_input(spark, input_dir, "daily_sales"))
        )
    ledger = KeyedTable(output_root / "merged_reports", MERGED_REPORTS_SCHEMA, [REPORT])
    merge_late_reports(totals, ledger, read_input(spark, input_dir, "late_sales"))

    row_count = F.col(ROW_COUNT)
    closed_row_count = F.col(changes.closed_name(ROW_COUNT))
    action = changes.action(closed_row_count == 0, row_count > closed_row_count)
    return totals.read().filter(row_count > 0).select(*PANEL_KEYS, *CELL_SUMS, action)


def catalog_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each item's latest record from the change files into the stored catalog."""
    output_root = resolve_output_dir(spark, output_dir)
    original_catalog = read_input(spark, input_dir, "item_catalog")
    catalog = KeyedTable(
        output_root / "item_catalog", INPUT_SCHEMAS["item_catalog"], [ITEM]
    )
    if not catalog.exists():
        catalog.replace(original_catalog)
    ledger = ExportLedger.of_items(output_root)
    ledger.load(read_input(spark, input_dir, "item_files"))

    latest_changes = changes.latest_item_changes(ledger.accepted())
    catalog.upsert(
        changes.compare_catalogs(latest_changes, catalog.read()).filter(
            F.col(ACTION) != KEPT
        )
    )
    return changes.compare_catalogs(catalog.read(), original_catalog)


def close_month(table: MonthlyTable, sales: DataFrame, month: int) -> None:
    """Store one month's panel rows, reading only its own sales and the five stored lag months."""
    month_panel = Panel.of(sales.filter(F.col(MONTH) == month)).rows()
    table.replace_months(with_lags(month_panel, pair_lags(table.read(), month)))


def append_month_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append or overwrite the latest month's panel rows, totals and lags in the stored table.

    Existing earlier months are left unchanged. Months missed by skipped runs are backfilled first.
    """
    sales = read_input(spark, input_dir, "daily_sales")
    table = MonthlyTable(
        resolve_output_dir(spark, output_dir) / "month_features", MONTH_FEATURES_SCHEMA
    )
    months = sorted(
        row[MONTH]
        for row in filter_non_null_keys(sales).select(MONTH).distinct().collect()
    )
    if months:
        *earlier_months, latest_month = months
        if not table.exists():
            table.replace_months(
                Panel.of(sales.filter(F.col(MONTH) < latest_month)).rows(LAGS)
            )
        for month in [*sorted(earlier_months - table.months().keys()), latest_month]:
            close_month(table, sales, month)
    return table.read()
