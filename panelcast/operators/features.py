"""Build the training and forecast feature tables and prepare them as model input."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.defaults import LAGS
from panelcast.functions.numbers import clamp, null_to_zero
from panelcast.operators.encodings import add_out_of_fold_encodings, encode_out_of_fold
from panelcast.operators.joins import join_lookup
from panelcast.operators.monthly import with_category
from panelcast.operators.pairs import (
    average_by_pair,
    average_for_pairs,
    join_with_defaults,
    forecast_rows,
    lag_sums,
    transfer_encodings,
)
from panelcast.operators.panel import Panel
from panelcast.runtime import materialize
from panelcast.schemas import (
    CATEGORY,
    PANEL_KEYS,
    ENCODED_KEYS,
    ENCODING_MARKER,
    FOLD,
    ID,
    ITEM,
    ITEM_TOTAL,
    LABEL,
    LAG_COLUMNS,
    MONTH,
    PAIR_KEYS,
    PAIR_ENCODING_COLUMNS,
    SHOP,
    SHOP_TOTAL,
    TARGET,
    TRAIN_FEATURES_SCHEMA,
    UNITS,
    columns_like,
)

SIDE = "side"
NO_CATEGORY = -1


def train_features(
    panel: Panel, extra_encodings: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return panel rows with totals, lags and out-of-fold encodings.

    The panel must already include categories. ``extra_encodings`` maps the name of each additional
    encoding to its grouping columns.
    """
    if invalid_names := set(extra_encodings or ()).difference(
        columns_like(extra_encodings or ())
    ):
        raise ValueError(f"The names {sorted(invalid_names)} lack {ENCODING_MARKER}.")
    encoded_df = encode_out_of_fold(panel, ENCODED_KEYS, lags=LAGS)
    if extra_encodings:
        return add_out_of_fold_encodings(encoded_df, extra_encodings).select(
            *TRAIN_FEATURES_SCHEMA.names, *extra_encodings
        )
    return encoded_df.select(*TRAIN_FEATURES_SCHEMA.names)


def build_net_sales_features(sales_df: DataFrame) -> DataFrame:
    """Build the net sales panel with fold assignments and out-of-fold shop and item encodings."""
    encoded_df = encode_out_of_fold(Panel.of(sales_df, clamped=False), PAIR_KEYS)
    return encoded_df.select(*PANEL_KEYS, TARGET, FOLD, *PAIR_ENCODING_COLUMNS)


@dataclass(frozen=True)
class PairProfiles:
    """Training aggregates needed to build the features of any shop-item pair for one month."""

    month: int
    known: DataFrame
    fill: dict[str, float | None]

    @classmethod
    def of(
        cls, train_df: DataFrame, month: int, pairs_df: DataFrame | None = None
    ) -> "PairProfiles":
        """Compute lags and mean encodings per pair. Unseen pairs default to zeros and global means.

        All columns that follow the encoding naming convention are included, even user-defined ones.
        If ``pairs_df`` is given, the profiles cover only those pairs and are evaluated lazily.
        """
        average_fn = (
            average_by_pair
            if pairs_df is None
            else partial(average_for_pairs, pairs_df)
        )
        profiles_df, global_means = average_fn(
            train_df, columns_like(train_df.columns), *lag_sums(month)
        )
        return cls(month, profiles_df, dict.fromkeys(LAG_COLUMNS, 0.0) | global_means)

    def features(self, pairs_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
        """Add the training table's columns to ``pairs_df``. Supports streaming DataFrames."""
        features_df = join_with_defaults(
            forecast_rows(pairs_df, self.month), self.known, self.fill
        )
        placeholder_totals = {SHOP_TOTAL: F.lit(0.0), ITEM_TOTAL: F.lit(0.0)}
        return with_category(features_df, catalog_df).withColumns(placeholder_totals)


def build_forecast_features(
    train_df: DataFrame,
    pairs_df: DataFrame,
    catalog_df: DataFrame,
    month: int,
    profiles: PairProfiles | None = None,
) -> DataFrame:
    """Return the pairs to forecast with their ids and the training table's columns for ``month``.

    Pass precomputed ``profiles`` of ``train_df`` for that month to avoid an extra scan.
    """
    features_df = (profiles or PairProfiles.of(train_df, month)).features(
        pairs_df, catalog_df
    )
    return features_df.select(
        ID, *(name for name in train_df.columns if name in features_df.columns)
    )


def rebuild_point_in_time_features(
    history_df: DataFrame, holdout_df: DataFrame, catalog_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return training and holdout features with encodings computed from ``history_df`` only.

    ``history_df`` covers complete months and is assigned new folds. ``holdout_df`` covers one later
    month and is treated like pairs to forecast. Its lags use only past data, so they are preserved.
    """
    panel = Panel.of(
        history_df.select(*PANEL_KEYS, F.col(TARGET).alias(UNITS)), clamped=False
    )
    train_df = materialize(train_features(panel.with_category(catalog_df)))
    encoding_cols = columns_like(train_df.columns)
    return model_input(train_df), model_input(
        transfer_encodings(holdout_df.drop(*encoding_cols), train_df, encoding_cols)
    )


def with_previous_totals(panel: Panel, pairs_df: DataFrame, month: int) -> DataFrame:
    """Return panel rows and forecast rows for ``month``, with prior-month shop and item totals."""
    panel = panel.checkpointed()
    forecast_df = forecast_rows(pairs_df, month)
    lagged_totals = []
    for key, total_col, monthly_df in (
        (SHOP, SHOP_TOTAL, panel.shop_months()),
        (ITEM, ITEM_TOTAL, panel.item_months()),
    ):
        lag_col = f"{total_col}_lag_1"
        next_month = F.try_add(MONTH, F.lit(1)).alias(MONTH)
        lagged_df = monthly_df.select(next_month, key, F.col(total_col).alias(lag_col))
        panel = panel.attach(lagged_df, [MONTH, key])
        forecast_df = join_lookup(
            forecast_df, lagged_df.filter(F.col(MONTH) == month).drop(MONTH), [key]
        )
        lagged_totals.append(null_to_zero(lag_col).alias(lag_col))
    columns = [*PANEL_KEYS, TARGET, *lagged_totals]
    return panel.rows().select(*columns).unionByName(forecast_df.select(*columns))


def with_label(features_df: DataFrame) -> DataFrame:
    """Add the clamped target as ``label`` and fill null categories with ``NO_CATEGORY``."""
    return features_df.withColumns(
        {
            LABEL: clamp(F.col(TARGET)),
            CATEGORY: F.coalesce(CATEGORY, F.lit(NO_CATEGORY)),
        }
    )


def model_input(features_df: DataFrame) -> DataFrame:
    """Add the label and fill null features. Encodings are null only in panels of under two rows."""
    encodings = {name: null_to_zero(name) for name in columns_like(features_df.columns)}
    return with_label(features_df).withColumns(encodings)


def downcast(df: DataFrame, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Downcast 64-bit ``columns`` to 32 bits. Integer overflow yields null instead of wrapping."""
    downcast_types = {"double": "float", "bigint": "int"}
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            prefix
            + name: F.col(name).try_cast(downcast_types.get(dtypes[name], dtypes[name]))
            for name in columns
        }
    )
