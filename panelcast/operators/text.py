"""Text features from item names: markers, tokens and TF-IDF weights.

The vocabulary is a joined DataFrame, so it scales with the catalog. MLlib's vectorizer keeps it on
one machine and caps its size, and its IDF gives zero weight to terms found in every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import names
from panelcast.functions.numbers import null_to_zero
from panelcast.operators.joins import join_lookup
from panelcast.operators.numbering import with_row_index
from panelcast.runtime import checkpoint
from panelcast.schemas import CATEGORY, ITEM, NAME

CLEAN_NAME = "clean_name"
NAME_MARKER_COLUMNS = ["star_count", "regional", "blu_ray"]
TERM = "term"
TERM_COUNT = "term_count"
TERM_INDEX = "term_index"
WEIGHT = "weight"


def with_name_markers(catalog: DataFrame) -> DataFrame:
    """Add the cleaned name, the star count and the regional and Blu-ray flags."""
    name = F.col(NAME)
    return catalog.withColumn(CLEAN_NAME, names.clean_name(name)).withColumns(
        {
            "star_count": names.star_count(name),
            "regional": names.regional_flag(F.col(CLEAN_NAME)),
            "blu_ray": names.blu_ray_flag(name),
        }
    )


def remove_stop_words(catalog: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokenize item names in any script, returning ordered ``tokens`` and a stop word count."""
    lookup_df = stop_words.select(
        F.lower("word").alias("word"), F.lit(True).alias("is_stop_word")
    )
    words = names.extract_words(names.lower_name(F.col(NAME)))
    tokens = catalog.select(ITEM, F.posexplode_outer(words).alias("position", "word"))
    non_stop_word = F.when(F.col("is_stop_word").isNull(), F.struct("position", "word"))
    return (
        join_lookup(tokens, checkpoint(lookup_df.distinct()), ["word"])
        .groupBy(ITEM)
        .agg(
            F.array_compact(F.sort_array(F.collect_list(non_stop_word))["word"]).alias(
                "tokens"
            ),
            F.count("is_stop_word").cast("int").alias("dropped_count"),
        )
    )


@dataclass(frozen=True)
class Corpus:
    """Tokenized documents, one per item. Empty documents count towards ``size``."""

    documents: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        catalog: DataFrame,
        text: Column,
        containing: str = names.LATIN_LETTER_PATTERN,
        stop_words: Sequence[str] = (),
    ) -> "Corpus":
        """Build a corpus by tokenizing a lowercase ``text`` expression with ``names.terms``."""
        terms = names.terms(text, containing, stop_words)
        return cls(catalog.select(ITEM, terms.alias("terms")), catalog.count())

    def vocabulary(self) -> DataFrame:
        """Return each term's document frequency and smoothed IDF."""
        return (
            self.documents.select(F.explode(F.array_distinct("terms")).alias(TERM))
            .groupBy(TERM)
            .agg(F.count("*").alias("doc_freq"))
            .withColumn("idf", F.log((1 + self.size) / (1 + F.col("doc_freq"))) + 1)
        )

    def numbered_vocabulary(self) -> DataFrame:
        """Return the vocabulary with a zero-based ``term_index``, in code point order."""
        return with_row_index(self.vocabulary(), [TERM], name=TERM_INDEX)

    def weights(self, vocabulary: DataFrame | None = None) -> DataFrame:
        """Return the term count and L2-normalized TF-IDF weight for each item and term.

        The result includes the columns of ``vocabulary``, which defaults to this corpus's own.
        Out-of-vocabulary terms are dropped. Counting and normalization share one shuffle by item.
        """
        vocabulary = checkpoint(self.vocabulary()) if vocabulary is None else vocabulary
        occurrences = self.documents.select(ITEM, F.explode_outer("terms").alias(TERM))
        tfidf = F.col(TERM_COUNT) * F.col("idf")
        # Sum in term order so that identical names get identical floating-point weights.
        ordered_window = Window.partitionBy(ITEM).orderBy(TERM)
        item_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            join_lookup(occurrences, vocabulary, [TERM])
            .filter(F.col("idf").isNotNull())
            .repartition(ITEM)
            .groupBy(ITEM, *vocabulary.columns)
            .agg(F.count("*").cast("int").alias(TERM_COUNT))
            .withColumn(WEIGHT, tfidf / F.sqrt(F.sum(tfidf * tfidf).over(item_window)))
        )


def with_term_lists(
    items: DataFrame, weights: DataFrame, /, **array_cols: str
) -> DataFrame:
    """Add columns of ``weights`` to ``items`` as arrays sorted by term. Arrays may be empty."""
    entries = F.sort_array(
        F.collect_list(F.struct(F.col(TERM).alias("_order"), *array_cols.values()))
    )
    item_entries = weights.groupBy(ITEM).agg(entries.alias("_entries"))
    arrays = {
        name: F.coalesce(f"_entries.{column}", F.array())
        for name, column in array_cols.items()
    }
    return items.join(item_entries, ITEM, "left").withColumns(arrays).drop("_entries")


def item_text_features(catalog: DataFrame) -> DataFrame:
    """Return each item's category, cleaned name, markers, and TF-IDF ``terms`` and ``weights``."""
    items = with_name_markers(catalog).select(
        ITEM, CATEGORY, CLEAN_NAME, *NAME_MARKER_COLUMNS
    )
    weights = Corpus.of(items, F.col(CLEAN_NAME)).weights()
    return with_term_lists(items, weights, terms=TERM, weights=WEIGHT)


def term_columns(terms: Sequence[str]) -> list[Column]:
    """Return a weight column per term (0 if absent), prefixed to avoid collisions such as "id"."""
    weights = F.map_from_arrays("terms", "weights")
    return [
        null_to_zero(F.try_element_at(weights, F.lit(term))).alias(f"tfidf_{term}")
        for term in terms
    ]
