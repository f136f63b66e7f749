"""Jobs that build target encodings and feature tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.defaults import FORECAST_MONTH
from panelcast.operators import encodings, features
from panelcast.operators.features import SIDE
from panelcast.operators.joins import union_labelled
from panelcast.operators.pairs import (
    IS_FILLED,
    repartition_by_item,
    unpivot_encodings,
    transfer_encodings,
)
from panelcast.operators.profiling import summarize_columns
from panelcast.operators.scaling import Scaler
from panelcast.plans.store import (
    FeatureStore,
    build_categorized_panel,
    derive_forecast_rows,
    derive_train_rows,
)
from panelcast.schemas import (
    CATEGORY,
    PANEL_KEYS,
    ENCODED_KEYS,
    ENCODING_COLUMNS,
    ID,
    ITEM_TOTAL,
    LABEL,
    LAG_COLUMNS,
    MODEL_FEATURES,
    PAIR_KEYS,
    PAIR_ENCODING_COLUMNS,
    SHOP,
    SHOP_TOTAL,
    TARGET,
)
from panelcast.sources.inputs import read_input

# Example custom encodings, mapping each output column to its grouping keys.
ADDED_ENCODINGS = {
    "shop_category_mean_enc": (SHOP, CATEGORY),
    "mean_enc_pair": PAIR_KEYS,
}


def group_mean_encodings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the panel with shop, item and category mean encodings over the full history."""
    encoded_df = encodings.encode_by_group_mean(
        build_categorized_panel(spark, input_dir), ENCODED_KEYS
    )
    return encoded_df.select(*PANEL_KEYS, TARGET, CATEGORY, *ENCODING_COLUMNS)


def past_only_encodings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the panel from earlier months only, avoiding leakage in time-based validation."""
    encoded_df = encodings.encode_from_past(
        build_categorized_panel(spark, input_dir), ENCODED_KEYS
    )
    return encoded_df.select(*PANEL_KEYS, TARGET, CATEGORY, *ENCODING_COLUMNS)


def out_of_fold_encodings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the net sales panel with out-of-fold shop and item encodings."""
    return features.build_net_sales_features(
        read_input(spark, input_dir, "daily_sales")
    )


def forecast_pair_encodings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return out-of-fold encodings for the forecast pairs, using global means for unseen pairs."""
    pairs = read_input(spark, input_dir, "forecast_pairs")
    encoded_df = transfer_encodings(
        pairs, out_of_fold_encodings(spark, input_dir), PAIR_ENCODING_COLUMNS
    )
    return encoded_df.select(ID, *PAIR_ENCODING_COLUMNS, IS_FILLED)


def pair_encodings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the three mean encodings a forecast would use for each pair with history."""
    train_df = derive_train_rows(spark, input_dir)
    mean_exprs = [F.avg(column).alias(column) for column in ENCODING_COLUMNS]
    return train_df.groupBy(*PAIR_KEYS, CATEGORY).agg(*mean_exprs)


def build_train_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the training table: the panel with totals, lags, category and encodings."""
    store = FeatureStore(spark, input_dir, output_dir)
    return store.store_train(derive_train_rows(spark, input_dir))


def _build_train_and_forecast(
    spark: SparkSession, input_dir: str, month: int
) -> dict[str, DataFrame]:
    train_df = derive_train_rows(spark, input_dir)
    pairs = read_input(spark, input_dir, "forecast_pairs")
    profiles = features.PairProfiles.of(train_df, month, pairs)
    return {
        "train": train_df,
        "forecast": derive_forecast_rows(train_df, input_dir, month, profiles),
    }


def build_forecast_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forecast_month: int = FORECAST_MONTH,
) -> DataFrame:
    """Build and store the forecast table: each pair's id and the training table's columns."""
    store = FeatureStore(spark, input_dir, output_dir, forecast_month)
    return store.store_forecast(derive_train_rows(spark, input_dir))


def added_encoding_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forecast_month: int = FORECAST_MONTH,
    added: Mapping[str, Sequence[str]] = ADDED_ENCODINGS,
) -> DataFrame:
    """Store both feature tables with custom encodings and return one row per pair and encoding.

    Any stored training column with ``mean_enc`` in its name is propagated to the forecast pairs.
    """
    store = FeatureStore(spark, input_dir, output_dir, forecast_month)
    train_df = store.store_train(
        features.train_features(build_categorized_panel(spark, input_dir), added)
    )
    profiles = features.PairProfiles.of(repartition_by_item(train_df), forecast_month)
    store.store_forecast(train_df, profiles)
    pairs = read_input(spark, input_dir, "forecast_pairs")
    return unpivot_encodings(pairs, profiles.known, profiles.fill)


def standardized_features(
    spark: SparkSession, input_dir: str, *, forecast_month: int = FORECAST_MONTH
) -> DataFrame:
    """Standardize both feature tables using training statistics and add the clamped label."""
    splits = _build_train_and_forecast(spark, input_dir, forecast_month)
    scaler = Scaler.fit(features.with_label(splits["train"]), MODEL_FEATURES)
    labeled_df = features.with_label(union_labelled(splits, SIDE))
    return scaler.transform(labeled_df).select(
        SIDE, *PANEL_KEYS, LABEL, *scaler.outputs
    )


def compact_feature_vectors(
    spark: SparkSession, input_dir: str, *, forecast_month: int = FORECAST_MONTH
) -> DataFrame:
    """Return both feature tables with features packed into float32 arrays, halving their size."""
    labeled_df = features.with_label(
        union_labelled(
            _build_train_and_forecast(spark, input_dir, forecast_month), SIDE
        )
    )
    return features.downcast(labeled_df, [*PAIR_KEYS, TARGET], prefix="narrow_").select(
        SIDE,
        *PANEL_KEYS,
        *(f"narrow_{key}" for key in PAIR_KEYS),
        F.col(f"narrow_{TARGET}").alias(LABEL),
        F.array(*(F.col(name).cast("float") for name in MODEL_FEATURES)).alias(
            "features"
        ),
    )


def feature_summary(
    spark: SparkSession, input_dir: str, *, forecast_month: int = FORECAST_MONTH
) -> DataFrame:
    """Summarize each feature in the training and forecast splits to reveal distribution shift."""
    columns = [TARGET, SHOP_TOTAL, ITEM_TOTAL, *LAG_COLUMNS, *ENCODING_COLUMNS]
    splits = _build_train_and_forecast(spark, input_dir, forecast_month)
    return union_labelled(
        {split: summarize_columns(splits[split], columns) for split in splits}, SIDE
    )
