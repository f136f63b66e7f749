"""Predict sales from item name and category alone, to support cold-start items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.base import ConstantModel
from panelcast.models.sparse_ridge import SparseRidge, weighted_sums
from panelcast.operators.text import NAME_MARKER_COLUMNS
from panelcast.runtime import checkpoint, materialize
from panelcast.schemas import CATEGORY, ITEM, LABEL, PREDICTION, ROW_COUNT

RIDGE = SparseRidge()


def _to_long_features(items_df: DataFrame) -> DataFrame:
    """Return one row per item and non-zero feature (category, name markers and terms)."""
    category = F.concat_ws("=", F.lit("category"), F.col(CATEGORY).cast("string"))
    terms = F.transform("terms", lambda term: F.concat(F.lit("term="), term))
    names = F.concat(
        F.array(category, *map(F.lit, NAME_MARKER_COLUMNS)),
        F.coalesce(terms, F.array()),
    )
    values = F.concat(
        F.array(F.lit(1.0), *NAME_MARKER_COLUMNS), F.coalesce("weights", F.array())
    )
    entries = F.arrays_zip(names.alias("feature"), values.alias("value"))
    return items_df.select(F.col(ITEM).alias("example"), F.inline(entries)).filter(
        F.col("value") != 0
    )


def predict_from_text(
    train_df: DataFrame, items_df: DataFrame, ridge: SparseRidge = RIDGE
) -> DataFrame:
    """Fit ridge regression on the labelled ``train_df`` and return a ``prediction`` per item.

    ``items_df`` holds the text features of all items to train on or score. Features depend only on
    the item, so one example per item, weighted by row count, gives the same fit as using all rows.
    Weights are normalized so that the L2 penalty has about as much influence as one average item.
    """
    item_totals_df = checkpoint(
        train_df.groupBy(ITEM).agg(
            F.sum(LABEL).alias(LABEL), F.count("*").alias(ROW_COUNT)
        )
    )
    global_mean, mean_row_count = item_totals_df.agg(
        F.sum(LABEL) / F.sum(ROW_COUNT), F.avg(ROW_COUNT)
    ).first()
    if global_mean is None:
        return ConstantModel().transform(items_df.select(ITEM), PREDICTION)
    examples_df = item_totals_df.select(
        F.col(ITEM).alias("example"),
        (F.col(LABEL) / F.col(ROW_COUNT) - global_mean).alias("label"),
        (F.col(ROW_COUNT) / mean_row_count).alias("weight"),
    )
    features_df = materialize(_to_long_features(items_df))
    scores_df = weighted_sums(features_df, ridge.fit(features_df, examples_df))
    return scores_df.select(
        F.col("example").alias(ITEM), (F.col("sum") + global_mean).alias(PREDICTION)
    )
