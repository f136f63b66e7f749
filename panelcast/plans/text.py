"""Text processing jobs for item names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.defaults import FORECAST_MONTH, holdout_month
from panelcast.functions.names import clean_name, lower_name
from panelcast.functions.numbers import clamp
from panelcast.models.item_text import predict_from_text
from panelcast.operators import text
from panelcast.operators.joins import union_labelled
from panelcast.operators.numbering import with_row_index
from panelcast.operators.panel import Panel
from panelcast.operators.text import TERM, TERM_COUNT, TERM_INDEX, WEIGHT, Corpus
from panelcast.schemas import (
    CATEGORY,
    PANEL_KEYS,
    ITEM,
    LABEL,
    MONTH,
    NAME,
    PAIR_KEYS,
    PREDICTION,
    TARGET,
)
from panelcast.sources.inputs import read_input

# Media format and edition terms in cleaned form. Note that cleaning turns "DVD" into "v".
FORMAT_TERMS = ("pc", "tv", "v", "mp", "lp", "pro")


def item_name_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each item's cleaned name, asterisk count, and regional and Blu-ray flags."""
    catalog_df = read_input(spark, input_dir, "item_catalog")
    return text.with_name_markers(catalog_df).select(
        ITEM, text.CLEAN_NAME, *text.NAME_MARKER_COLUMNS
    )


def name_tokens_without_stop_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize item names in any Unicode script and remove stop words."""
    catalog_df = read_input(spark, input_dir, "item_catalog")
    return text.remove_stop_words(
        catalog_df, read_input(spark, input_dir, "stop_words")
    )


def name_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build indexed vocabularies for raw and cleaned names, with document frequencies."""
    catalog_df = read_input(spark, input_dir, "item_catalog")
    name_forms = {"raw": lower_name(F.col(NAME)), "clean": clean_name(F.col(NAME))}
    vocabularies = {
        form: Corpus.of(catalog_df, name_col).vocabulary()
        for form, name_col in name_forms.items()
    }
    terms_df = union_labelled(vocabularies, "name_form")
    indexed_df = with_row_index(terms_df, [TERM], within=["name_form"], name=TERM_INDEX)
    return indexed_df.select("name_form", TERM, TERM_INDEX, "doc_freq", "idf")


def raw_name_tfidf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute TF-IDF weights for raw item names, with one row per item and term."""
    corpus = Corpus.of(
        read_input(spark, input_dir, "item_catalog"), lower_name(F.col(NAME))
    )
    return corpus.weights().select(ITEM, TERM, TERM_COUNT, WEIGHT)


def item_term_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each cleaned item name as a sparse TF-IDF vector over the full vocabulary."""
    catalog_df = read_input(spark, input_dir, "item_catalog")
    corpus = Corpus.of(catalog_df, clean_name(F.col(NAME)))
    vocab_df = corpus.numbered_vocabulary().withColumn(
        TERM_INDEX, F.col(TERM_INDEX).cast("int")
    )
    items_df = catalog_df.select(
        ITEM, F.lit(vocab_df.count()).cast("int").alias("vocabulary_size")
    )
    weights_df = corpus.weights(vocab_df)
    return text.with_term_lists(
        items_df, weights_df, term_indices=TERM_INDEX, weights=WEIGHT
    )


def item_term_columns(
    spark: SparkSession, input_dir: str, *, terms: Sequence[str] = FORMAT_TERMS
) -> DataFrame:
    """Return each item's category and one TF-IDF weight column per term in ``terms``."""
    items_df = text.item_text_features(read_input(spark, input_dir, "item_catalog"))
    return items_df.select(ITEM, CATEGORY, *text.term_columns(terms))


def text_feature_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each panel row with its item's category, cleaned name, flags and TF-IDF weights."""
    items_df = text.item_text_features(read_input(spark, input_dir, "item_catalog"))
    panel = Panel.of(read_input(spark, input_dir, "daily_sales")).attach(
        items_df, [ITEM]
    )
    return panel.rows().select(*PANEL_KEYS, *items_df.drop(ITEM).columns)


def text_model_holdout(
    spark: SparkSession, input_dir: str, *, forecast_month: int = FORECAST_MONTH
) -> DataFrame:
    """Predict the last month of history from item names and categories alone.

    These are the only features available for new items, so this estimates cold-start accuracy.
    """
    month = holdout_month(forecast_month)
    label_col = clamp(F.col(TARGET)).alias(LABEL)
    panel = Panel.of(read_input(spark, input_dir, "daily_sales")).checkpointed()
    text_features_df = text.item_text_features(
        read_input(spark, input_dir, "item_catalog")
    )
    items_df = (
        panel.item_months().select(ITEM).distinct().join(text_features_df, ITEM, "left")
    )

    train_df = panel.months(F.col(MONTH) < month).rows().select(ITEM, label_col)
    holdout_panel = panel.months(F.col(MONTH) == month).attach(
        predict_from_text(train_df, items_df), [ITEM]
    )
    return holdout_panel.rows().select(*PAIR_KEYS, label_col, PREDICTION)
