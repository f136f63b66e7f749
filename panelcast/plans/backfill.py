"""Incremental backfill of the lagged panel for late-arriving sales, reading only affected months."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.defaults import LAGS
from panelcast.filesystem import Location
from panelcast.operators.changes import (
    ACTION,
    INSERTED,
    KEPT,
    REMOVED,
    UPDATED,
    LagRepair,
    current_reports,
)
from panelcast.operators.monthly import monthly_cells
from panelcast.operators.panel import Panel
from panelcast.runtime import checkpoint, resolve_output_dir, create_local_df
from panelcast.schemas import (
    PANEL_KEYS,
    PANEL_KEY_TYPES,
    DOUBLE,
    ITEM,
    LAG_COLUMNS,
    MONTH,
    SHOP,
    STRING,
    TARGET,
    build_schema,
)
from panelcast.sources.inputs import get_input_versions, read_input
from panelcast.sources.keyed import KeyedTable
from panelcast.sources.tables import DerivedTable
from panelcast.sources.versions import (
    read_current_metadata,
    is_made_from,
    write_metadata,
)

LAGGED_PANEL_SCHEMA = build_schema(
    PANEL_KEY_TYPES | dict.fromkeys([TARGET, *LAG_COLUMNS], DOUBLE) | {ACTION: STRING}
)


@dataclass(frozen=True)
class _Tables:
    """The lagged panel and its closed-history source tables: cells, shops and items."""

    panel: KeyedTable
    cells: DerivedTable
    shops: DerivedTable
    items: DerivedTable

    @classmethod
    def under(cls, output_root: Location) -> "_Tables":
        history_dir = output_root / "closed_history"
        return cls(
            KeyedTable(
                output_root / "lagged_panel",
                LAGGED_PANEL_SCHEMA,
                PANEL_KEYS,
                bucket_by=[MONTH],
            ),
            DerivedTable(history_dir / "cells", partition_by=[MONTH]),
            DerivedTable(history_dir / "shops"),
            DerivedTable(history_dir / "items", partition_by=[MONTH]),
        )

    def close(self, sales: DataFrame) -> None:
        """Overwrite all four tables from the sales history, with no late sales applied."""
        panel = Panel.of(sales).checkpointed()
        nonzero_cells = (
            panel.rows().filter(F.col(TARGET) > 0).select(*PANEL_KEYS, TARGET)
        )
        self.cells.replace(nonzero_cells.hint("rebalance", MONTH))
        self.shops.replace(panel.shop_months().select(MONTH, SHOP))
        self.items.replace(
            panel.item_months().select(MONTH, ITEM).hint("rebalance", MONTH)
        )
        self.panel.replace(
            panel.rows(LAGS).withColumn(ACTION, F.lit(KEPT)), gather=False
        )

    def repair(self, late_cells: DataFrame, changed_months: set[int]) -> None:
        """Apply ``late_cells`` to ``changed_months`` and the months whose lags depend on them."""
        active_months = (
            self.shops.read()
            .select(MONTH)
            .union(late_cells.select(MONTH))
            .distinct()
            .collect()
        )
        dependent_months = {month + lag for month in changed_months for lag in LAGS}
        affected_months = sorted(
            changed_months
            | dependent_months.intersection(month for (month,) in active_months)
        )
        closed_history = self.cells.read(), self.shops.read(), self.items.read()
        repair = LagRepair(*closed_history, late_cells, affected_months)
        changed_cells = checkpoint(repair.changed_cells())

        stored_panel = self.panel.read(
            near=create_local_df(
                late_cells.sparkSession, zip(affected_months), f"{MONTH} int"
            )
        )
        revert_action = (
            F.when(F.col(ACTION) == INSERTED, REMOVED).otherwise(KEPT).alias(ACTION)
        )
        stale_cells = (
            stored_panel.filter(
                F.col(ACTION).isin(INSERTED, UPDATED)
                & F.col(MONTH).isin(affected_months)
            )
            .join(changed_cells, PANEL_KEYS, "left_anti")
            .select(*PANEL_KEYS, revert_action)
        )
        self.panel.upsert(
            repair.with_values(checkpoint(changed_cells.unionByName(stale_cells)))
        )


def read_lagged_panel(output_root: Location) -> DataFrame:
    """Read the lagged panel as of the latest backfill, excluding soft-deleted rows."""
    return (
        _Tables.under(output_root)
        .panel.read()
        .filter(F.col(ACTION) != REMOVED)
        .drop(ACTION)
    )


def late_sales_lag_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the stored lagged panel with all late sales to date and return the rows they change.

    A late sale increases its own cell's target and lag features up to a year later, and may make a
    shop or item active in a month. Earlier backfills invalidated by a corrected report are
    reverted. The sales history is reread only if it has changed, and each run processes only the
    months whose late sales differ from those already applied, plus their dependent months.
    """
    output_root = resolve_output_dir(spark, output_dir)
    tables = _Tables.under(output_root)
    state_path = output_root / "applied_late_sales"
    input_versions = get_input_versions(spark, input_dir, ["daily_sales"])
    if not is_made_from(state_path, input_versions):
        sales = read_input(spark, input_dir, "daily_sales")
        write_metadata(state_path, sources=None)
        tables.close(sales)
        write_metadata(state_path, sources=input_versions, digests=[])

    reports = current_reports(read_input(spark, input_dir, "late_sales"))
    late_cells = checkpoint(monthly_cells(reports).select(*PANEL_KEYS, TARGET))
    digests = dict(
        late_cells.groupBy(MONTH)
        .agg(F.bit_xor(F.xxhash64(*late_cells.columns)))
        .collect()
    )
    metadata = read_current_metadata(state_path)
    applied_digests = dict(metadata["digests"])
    changed_months = {month for month, _ in digests.items() ^ applied_digests.items()}
    if changed_months:
        # Invalidate these digests first so an interrupted backfill is retried, whatever arrives next.
        pending_digests = applied_digests | dict.fromkeys(changed_months)
        write_metadata(
            state_path,
            sources=metadata["sources"],
            digests=list(pending_digests.items()),
        )
        tables.repair(late_cells, changed_months)
        write_metadata(
            state_path, sources=metadata["sources"], digests=list(digests.items())
        )
    return tables.panel.read().filter(F.col(ACTION).isin(INSERTED, UPDATED))
