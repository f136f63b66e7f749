"""Row indexing and contiguous fold assignment for the panel, ordered by month, shop and item.

Each month is a cross join of its active shops and items, so a row's index can be derived from its
shop rank and item rank. Only the active shops and items are sorted, never the full panel.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.numbering import with_row_index
from panelcast.operators.panel import Panel
from panelcast.runtime import checkpoint, create_local_df
from panelcast.schemas import FOLD, ITEM, MONTH, ROW_INDEX, SHOP

# Maximum shops or items per month to rank in one window partition, which runs as a single task.
MAX_WINDOW_ROWS = 250_000

_AXIS = "axis"
_MEMBER = "member"
_RANK = "rank"


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def fold_starts(num_rows: int, num_folds: int) -> list[int]:
    """Return the start index of each non-empty fold after fold 0. Early folds get the remainder."""
    fold_size, remainder = divmod(num_rows, num_folds)
    starts = (fold * fold_size + min(fold, remainder) for fold in range(1, num_folds))
    return [start for start in starts if start < num_rows]


def fold_of_index(num_rows: int, num_folds: int) -> Column:
    """Return an expression that maps ``row_index`` to a fold number."""
    return _count_true(
        F.col(ROW_INDEX) >= start for start in fold_starts(num_rows, num_folds)
    )


@dataclass(frozen=True)
class Folds:
    """Contiguous folds, defined by the first (month, shop, item) key of each fold after fold 0."""

    first_cells: Sequence[tuple[int, int, int]]

    def splits_month(self) -> Column:
        """Return whether the row's month contains a fold boundary."""
        return F.col(MONTH).isin([month for month, _, _ in self.first_cells])

    def of_month(self) -> Column:
        """Return the fold number of a month. Only valid for months without a fold boundary."""
        return _count_true(F.col(MONTH) > month for month, _, _ in self.first_cells)

    def of_cell(self) -> Column:
        """Return the fold number of a (month, shop, item) key."""
        return _count_true(F.col(ITEM) >= bound for bound in self._first_items())

    def rows_of(self, panel: Panel, lags: Sequence[int] = ()) -> DataFrame:
        """Return panel rows with their ``fold``, comparing month and shop once per shop-month."""
        item_bounds = {
            f"_first_item_{i}": bound for i, bound in enumerate(self._first_items())
        }
        fold = _count_true(F.col(ITEM) >= F.col(bound_col) for bound_col in item_bounds)
        return (
            panel.with_shop_columns(item_bounds)
            .rows(lags)
            .withColumn(FOLD, fold)
            .drop(*item_bounds)
        )

    def _first_items(self) -> list[Column]:
        """Return the shop-month's minimum item ID at or past each fold boundary; null if none."""
        item_bounds = []
        for month, shop, item in self.first_cells:
            in_month = F.col(MONTH) == month
            past_boundary = (F.col(MONTH) > month) | (in_month & (F.col(SHOP) > shop))
            item_bounds.append(
                F.when(past_boundary, -(2**63)).when(
                    in_month & (F.col(SHOP) == shop), item
                )
            )
        return item_bounds


class GridOrder:
    """Row ordering of a panel, derived from each month's active shops and items."""

    def __init__(self, shop_months: DataFrame, item_months: DataFrame):
        shops, items = (
            active_df.select(MONTH, F.lit(key).alias(_AXIS), F.col(key).alias(_MEMBER))
            for key, active_df in ((SHOP, shop_months), (ITEM, item_months))
        )
        self._members = shops.unionByName(items)
        count_exprs = [F.count_if(F.col(_AXIS) == key) for key in (SHOP, ITEM)]
        self._sizes = sorted(
            map(tuple, self._members.groupBy(MONTH).agg(*count_exprs).collect())
        )
        *self._first_rows, self.row_count = accumulate(
            (num_shops * num_items for _, num_shops, num_items in self._sizes),
            initial=0,
        )

    @classmethod
    def of_panel(cls, panel: Panel) -> "GridOrder":
        return cls(panel.shop_months(), panel.item_months())

    @classmethod
    def of_rows(cls, df: DataFrame) -> "GridOrder":
        """Derive the ordering from stored panel rows, which must cover complete months."""
        return cls(
            *(checkpoint(df.select(MONTH, key).distinct()) for key in (SHOP, ITEM))
        )

    def months(self) -> DataFrame:
        """Return a broadcast lookup of ``shops``, ``items`` and ``first_row`` by calendar month."""
        rows = [
            (*size, offset)
            for size, offset in zip(self._sizes, self._first_rows, strict=True)
        ]
        schema = f"{MONTH} int, shops bigint, items bigint, first_row bigint"
        return F.broadcast(create_local_df(self._members.sparkSession, rows, schema))

    def cut(self, num_folds: int) -> Folds:
        """Split the rows into ``num_folds`` contiguous folds whose sizes differ by at most one."""
        boundaries = [
            self._place(start) for start in fold_starts(self.row_count, num_folds)
        ]
        if not boundaries:
            return Folds([])
        months, shop_ranks, item_ranks = zip(*boundaries, strict=True)
        ranks = self._ranks(self._members.filter(F.col(MONTH).isin(*months)))
        rank_rows = ranks.filter(F.col(_RANK).isin(*shop_ranks, *item_ranks)).collect()
        id_by_rank = {
            (row[MONTH], row[_AXIS], row[_RANK]): row[_MEMBER] for row in rank_rows
        }
        return Folds(
            [
                (m, id_by_rank[m, SHOP, s], id_by_rank[m, ITEM, i])
                for m, s, i in boundaries
            ]
        )

    def numbered_rows(self, panel: Panel) -> DataFrame:
        """Return the panel rows with a consecutive, zero-based ``row_index``."""
        ranks = self._ranks(self._members)
        shop_offset = F.col("first_row") + F.col(_RANK) * F.col("items")
        shops = (
            ranks.filter(F.col(_AXIS) == SHOP)
            .join(self.months(), MONTH)
            .select(MONTH, F.col(_MEMBER).alias(SHOP), shop_offset.alias(ROW_INDEX))
        )
        items = ranks.filter(F.col(_AXIS) == ITEM).select(
            MONTH, F.col(_MEMBER).alias(ITEM), _RANK
        )
        df = panel.attach(shops, [MONTH, SHOP]).attach(items, [MONTH, ITEM]).rows()
        return df.withColumn(ROW_INDEX, F.col(ROW_INDEX) + F.col(_RANK)).drop(_RANK)

    def _ranks(self, members: DataFrame) -> DataFrame:
        if any(
            max(num_shops, num_items) > MAX_WINDOW_ROWS
            for _, num_shops, num_items in self._sizes
        ):
            return with_row_index(members, [_MEMBER], within=[MONTH, _AXIS], name=_RANK)
        window = Window.partitionBy(MONTH, _AXIS).orderBy(_MEMBER)
        return members.withColumn(_RANK, F.row_number().over(window) - 1)

    def _place(self, row_index: int) -> tuple[int, int, int]:
        """Convert a row index to its month and the shop and item ranks within that month."""
        month_index = bisect_right(self._first_rows, row_index) - 1
        month, _, num_items = self._sizes[month_index]
        return month, *divmod(row_index - self._first_rows[month_index], num_items)
