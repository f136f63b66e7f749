"""The dense panel: the cross join of active shops and active items within each month.

Most panel rows are zeros, and they outnumber sales rows several times over. The panel is therefore
represented as two small factor tables, and only expanded by the final join of a query plan:

* ``shops`` has one row per active shop and month.
* ``strips`` has one row per active item and month, with a map from shop to units sold.

Lags, categories and encodings are added to the factor tables, so dense rows are never shuffled or
sorted. To limit map size when there are many shops, shops are hashed into blocks, and ``strips``
has one row per item, month and shop block.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import null_to_zero
from panelcast.operators.joins import join_in_tiles, join_null_safe
from panelcast.operators.monthly import daily_targets
from panelcast.runtime import checkpoint, choose_num_partitions
from panelcast.schemas import (
    CATEGORY,
    PANEL_KEYS,
    ITEM,
    ITEM_TOTAL,
    MONTH,
    ROW_COUNT,
    SHOP,
    SHOP_TOTAL,
    TARGET,
    lag_name,
)

HAS_ROWS = "has_rows"

SHOPS_PER_BLOCK = 128
BROADCAST_SHOP_MONTHS = 250_000

_SHOP_BLOCK = "_shop_block"
_SOLD = "_sold"


@dataclass(frozen=True)
class Layout:
    """Partitioning and join strategy for a panel, chosen from its measured size."""

    blocks: int
    tasks: int
    few_shops: bool

    @classmethod
    def measure(cls, shop_months: DataFrame) -> "Layout":
        """Choose a layout from each month's counts of active shops and sales rows."""
        monthly_stats = (
            shop_months.groupBy(MONTH).agg(F.count("*"), F.sum(ROW_COUNT)).collect()
        )
        shop_counts = [count for _, count, _ in monthly_stats]
        num_sales_rows = sum(row_count for _, _, row_count in monthly_stats)
        return cls(
            blocks=math.ceil(max(shop_counts, default=1) / SHOPS_PER_BLOCK),
            tasks=choose_num_partitions(shop_months.sparkSession, num_sales_rows),
            few_shops=sum(shop_counts) <= BROADCAST_SHOP_MONTHS,
        )

    @property
    def block_keys(self) -> list[str]:
        return [_SHOP_BLOCK] if self.blocks > 1 else []

    def with_block(self, df: DataFrame) -> DataFrame:
        block_id = F.pmod(F.xxhash64(SHOP), F.lit(self.blocks))
        return df.withColumn(_SHOP_BLOCK, block_id) if self.blocks > 1 else df

    def by_item(self, df: DataFrame) -> DataFrame:
        """Repartition by item with a fixed partition count; Spark would use the unexpanded size."""
        return df.repartition(self.tasks, ITEM, *self.block_keys)

    def grid(
        self,
        items: DataFrame,
        shops: DataFrame,
        keys: Sequence[str],
        shop_id: str = SHOP,
    ) -> DataFrame:
        """Cross join items and shops by month. A plain join would use only one task per month."""
        if self.few_shops:
            return items.join(F.broadcast(shops), list(keys))
        return join_in_tiles(items, shops, keys, ITEM, shop_id, self.tasks)


def _build_item_shop_blocks(
    targets: DataFrame, shops: DataFrame, layout: Layout
) -> DataFrame:
    monthly_sales = targets.groupBy(*PANEL_KEYS).agg(F.sum(TARGET).alias(TARGET))
    item_block_keys = [MONTH, ITEM, *layout.block_keys]
    block_sales = (
        layout.by_item(layout.with_block(monthly_sales))
        # Spark sorts by these keys. Putting item first speeds up later aggregations by item.
        .groupBy(ITEM, MONTH, *layout.block_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(SHOP, TARGET))).alias(_SOLD),
            F.sum(TARGET).alias(ITEM_TOTAL),
        )
        .select(*item_block_keys, _SOLD, ITEM_TOTAL)
    )
    if layout.blocks == 1:
        return block_sales
    # An active item also needs a row for each block with no sales, which later expands to zeros.
    item_months = monthly_sales.groupBy(MONTH, ITEM).agg(
        F.sum(TARGET).alias(ITEM_TOTAL)
    )
    shop_blocks = shops.select(MONTH, _SHOP_BLOCK).distinct()
    item_blocks = layout.grid(item_months, shop_blocks, [MONTH], shop_id=_SHOP_BLOCK)
    return layout.by_item(
        item_blocks.join(block_sales.drop(ITEM_TOTAL), item_block_keys, "left")
    )


@dataclass(frozen=True)
class Panel:
    """A dense panel in factored form. ``rows`` expands it into a regular DataFrame."""

    shops: DataFrame
    strips: DataFrame
    layout: Layout
    is_checkpointed: bool = False

    @classmethod
    def of(cls, sales: DataFrame, clamped: bool = True) -> "Panel":
        """Build a panel from daily sales. Any row, even a return, marks its shop and item active.

        With ``clamped``, each daily count is clamped before it is summed; otherwise the target is
        net sales, and can be negative.
        """
        targets = daily_targets(sales, clamped)
        shop_months = checkpoint(
            targets.groupBy(MONTH, SHOP).agg(
                F.sum(TARGET).alias(SHOP_TOTAL), F.count("*").alias(ROW_COUNT)
            )
        )
        layout = Layout.measure(shop_months)
        shops = layout.with_block(shop_months.drop(ROW_COUNT))
        return cls(shops, _build_item_shop_blocks(targets, shops, layout), layout)

    def checkpointed(self) -> "Panel":
        """Return the panel with ``strips`` checkpointed, to avoid recomputing it on each pass."""
        if self.is_checkpointed:
            return self
        return replace(self, strips=checkpoint(self.strips), is_checkpointed=True)

    def months(self, condition: Column) -> "Panel":
        """Filter the panel to months matching ``condition``, as if the others had no sales."""
        return replace(
            self,
            shops=self.shops.filter(condition),
            strips=self.strips.filter(condition),
        )

    def shop_months(self) -> DataFrame:
        """Return each month's active shops, with their totals and attached columns."""
        return self.shops.drop(_SHOP_BLOCK)

    def item_months(self) -> DataFrame:
        """Return each month's active items, with their totals and attached columns."""
        items = self.strips.drop(_SOLD, _SHOP_BLOCK)
        return items.dropDuplicates([MONTH, ITEM]) if self.layout.blocks > 1 else items

    def attach(self, lookup_df: DataFrame, keys: Sequence[str]) -> "Panel":
        """Left-join ``lookup_df``, which must be unique on ``keys``, to the panel.

        The join key is the shop, the item or an attached item column, optionally with the month.
        Attached columns may be null or skewed, so pass their lookup through ``broadcast_if_small``.
        """
        if SHOP in keys:
            return replace(self, shops=self.shops.join(lookup_df, list(keys), "left"))
        if ITEM in keys:
            # A shuffle join may change the partition count. If it doesn't, Spark shuffles once.
            joined_df = self.layout.by_item(self.strips).join(
                lookup_df, list(keys), "left"
            )
            item_blocks = self.layout.by_item(joined_df)
        else:
            item_blocks = join_null_safe(self.strips, lookup_df, keys, "left")
        return replace(self, strips=item_blocks, is_checkpointed=False)

    def with_shop_columns(self, columns: Mapping[str, Column]) -> "Panel":
        """Add columns that depend only on month and shop."""
        return replace(self, shops=self.shops.withColumns(dict(columns)))

    def with_category(self, catalog: DataFrame) -> "Panel":
        """Add each item's category, or null for items missing from the catalog."""
        return self.attach(catalog.select(ITEM, CATEGORY), [ITEM])

    def rows(self, lags: Sequence[int] = ()) -> DataFrame:
        """Expand to dense rows with the target, ``has_rows``, monthly totals and attached columns.

        Each entry in ``lags`` adds the pair's target from that many calendar months earlier, or 0.
        A pair's months can have gaps, so this uses range frames instead of the row-based ``lag``.
        """
        item_blocks = self.strips
        if lags:
            window = Window.partitionBy(ITEM, *self.layout.block_keys).orderBy(
                F.col(MONTH).cast("bigint")
            )
            item_blocks = self.layout.by_item(item_blocks).withColumns(
                {
                    lag_name(k): F.first(_SOLD).over(window.rangeBetween(-k, -k))
                    for k in lags
                }
            )
        units = F.try_element_at(_SOLD, F.col(SHOP))
        lag_exprs = {
            lag_name(k): null_to_zero(F.try_element_at(lag_name(k), F.col(SHOP)))
            for k in lags
        }
        return (
            self.layout.grid(item_blocks, self.shops, [MONTH, *self.layout.block_keys])
            .withColumns(
                {TARGET: null_to_zero(units), HAS_ROWS: units.isNotNull(), **lag_exprs}
            )
            .drop(_SOLD, _SHOP_BLOCK)
        )


def sort_panel(df: DataFrame) -> DataFrame:
    """Globally sort panel rows by month, shop and item in ascending order."""
    return df.orderBy(*PANEL_KEYS)
