"""Quality rules based on per-document text statistics and per-host boilerplate lines."""

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_rows, map_texts
from panelcast.llm.columns import (
    WORD_PATTERN,
    let,
    with_lookup_value,
    null_to_empty,
    unpack,
    unique_column_name,
    with_struct_fields,
)
from panelcast.operators.joins import broadcast_if_small, join_lookup, join_null_safe
from panelcast.runtime import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
SKETCH_SIZE = 128

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_HOST_LINE_KEYS = ("host", "line")
_BIGRAM_HASH_MULTIPLIER = 1_000_000_007
_BIGRAM_HASH_MODULUS = 2**31 - 1


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    ngrams = list(
        zip(*(words[offset:] for offset in range(REPEAT_WINDOW)), strict=False)
    )
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines and repeated words."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _split_lines() -> Column:
    return F.split(null_to_empty(), "\n")


def _normalize_line(line: Column) -> Column:
    """Normalize case, digits and whitespace. A blank line becomes an empty string."""
    collapsed = F.regexp_replace(F.lower(line), r"[\x09-\x0D]\s*| \s+", " ")
    return F.trim(F.regexp_replace(collapsed, "[0-9]+", "0"))


def _line_hash(line: Column) -> Column:
    """Hash the normalized line, returning null for a blank line."""
    return let(_normalize_line(line), lambda text: F.when(text != "", F.xxhash64(text)))


@lru_cache(maxsize=1 << 17)
def _word_hash(word: bytes) -> int:
    return int.from_bytes(md5(word, usedforsecurity=False).digest()[:4])


def _minhash_sketch(text: bytes) -> np.ndarray:
    """Build a bottom-k MinHash sketch of word bigrams. Sketch overlap approximates text overlap."""
    word_hashes = np.fromiter(map(_word_hash, text.split()), np.int64)
    bigram_hashes = (
        word_hashes[:-1] * _BIGRAM_HASH_MULTIPLIER + word_hashes[1:]
    ) % _BIGRAM_HASH_MODULUS
    return np.unique(bigram_hashes)[:SKETCH_SIZE].astype(np.int32)


def _join_line_documents(
    hashed_docs: DataFrame, lines: DataFrame, column: str
) -> DataFrame:
    """Join the materialized ``lines`` to each document containing them, adding its ``column``."""
    doc_lines = hashed_docs.select(
        "host", column, F.explode("lines.line").alias("line")
    )
    return join_null_safe(
        doc_lines, broadcast_if_small(lines), _HOST_LINE_KEYS, "inner"
    )


@dataclass(frozen=True)
class LineRules:
    """Removes per-host boilerplate lines and rejects short, repetitive or boilerplate-heavy texts.

    A line is boilerplate if it occurs in more than ``max_documents`` of the host's documents.
    Documents with the same normalized lines count once, so duplicated text does not become
    boilerplate; removing duplicates is left to deduplication.

    - For lines with at least ``substantial_words`` words, that threshold applies regardless of host
      size, and each cluster of near duplicates also counts once. Near duplicates share at least
      ``near_copy_percent`` of their word bigrams, as estimated from their MinHash sketches.
    - Shorter lines can recur by chance, so they must also occur in more than ``max_share`` of the
      host's documents.

    ``host`` is the name of the host column. Null is treated as a host of its own.
    """

    host: str = "source"
    max_documents: int = 4
    max_share: float = 0.01
    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_percent: int = 50
    substantial_words: int = 5
    near_copy_percent: int = 75

    def frequent_lines(self, docs: DataFrame) -> DataFrame:
        """Return boilerplate lines as ``host``, ``line`` (hash) and ``documents`` (count).

        The number of lines per host is unbounded. Only hashes are shuffled.
        """
        return self._frequent(self._hashed(docs))

    def _hashed(self, docs: DataFrame) -> DataFrame:
        """Materialize each document's ``host``, ``digest``, distinct ``lines`` and ``sketch``."""

        def build_line_struct(line: Column) -> Column:
            word_count = F.size(F.split(line, " ", self.substantial_words))
            is_substantial = word_count >= self.substantial_words
            return F.struct(
                F.xxhash64(line).alias("line"), is_substantial.alias("substantial")
            )

        normalized = F.sort_array(
            F.array_distinct(
                F.array_remove(F.transform(_split_lines(), _normalize_line), "")
            )
        )
        df = with_struct_fields(
            docs.select(F.col(self.host).alias("host"), "text"),
            F.struct(F.xxhash64("text").alias("digest"), normalized.alias("normals")),
        )
        normalized_text = F.array_join("normals", " ").cast("binary")
        df = map_rows(
            df, "sketch", pa.list_(pa.int32()), _minhash_sketch, normalized_text
        )
        lines = F.transform("normals", build_line_struct).alias("lines")
        return materialize(df.select("host", "digest", lines, "sketch"))

    def _frequent(self, hashed_docs: DataFrame) -> DataFrame:
        distinct_docs = materialize(hashed_docs.select("host", "lines").distinct())
        host_sizes = distinct_docs.groupBy(F.col("host").alias("key")).agg(
            F.count("*").alias("value")
        )
        line_counts = materialize(
            distinct_docs.select("host", F.inline("lines"))
            .groupBy(*_HOST_LINE_KEYS, "substantial")
            .agg(F.count("*").alias("documents"))
            .filter(F.col("documents") > self.max_documents)
        )
        short_lines = (
            with_lookup_value(
                line_counts.filter("NOT substantial"),
                F.col("host"),
                materialize(host_sizes),
                "size",
            )
            .filter(F.col("documents") > self.max_share * F.col("size"))
            .drop("size")
        )
        substantial_lines = self._in_many_families(
            hashed_docs, line_counts.filter("substantial")
        )
        return short_lines.unionByName(substantial_lines).drop("substantial")

    def _in_many_families(self, hashed_docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the ``lines`` that occur in more than ``max_documents`` near-duplicate clusters.

        Each pass removes one cluster per line: the document with the minimum sketch and its near
        duplicates. This avoids collecting a line's documents or comparing all pairs of them.
        """
        intersection_size = F.size(F.array_intersect("sketch", "founder"))
        total_size = F.size("sketch") + F.size("founder")
        is_dissimilar = let(
            intersection_size,
            lambda n: 100 * n < self.near_copy_percent * (total_size - n),
        )
        remaining = materialize(_join_line_documents(hashed_docs, lines, "sketch"))
        for _ in range(self.max_documents):
            representatives = materialize(
                remaining.groupBy(*_HOST_LINE_KEYS).agg(
                    F.min("sketch").alias("founder")
                )
            )
            remaining = (
                join_lookup(remaining, representatives, _HOST_LINE_KEYS)
                .filter(is_dissimilar)
                .drop("founder")
            )
        return remaining.drop("sketch").distinct()

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return all rows with boilerplate removed from ``text`` and the following columns added.

        - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``: the
          ``text_counts`` of the original text.
        - ``n_removed_lines`` and ``n_removed_words``: the amount of boilerplate removed.
        - ``base_failed``: the original text has too few words or too many repeated words. Null and
          blank texts have zero words.
        - ``kept``: not ``base_failed``, and at most ``max_removed_percent`` of words were removed.
        """
        hashed_docs = self._hashed(docs)
        boilerplate = materialize(
            _join_line_documents(
                hashed_docs, materialize(self._frequent(hashed_docs)), "digest"
            )
            .groupBy(F.struct("host", "digest").alias("key"))
            .agg(F.sort_array(F.collect_set("line")).alias("value"))
        )
        # On a digest collision, texts share a blocklist, but it still contains only their host's boilerplate.
        join_key = F.struct(
            F.col(self.host).alias("host"), F.xxhash64("text").alias("digest")
        )
        counts_col = unique_column_name(docs, "counts")
        blocklist_col = unique_column_name(docs, "banned")
        counts_type = pa.struct(dict.fromkeys(_COUNT_COLUMNS, pa.int64()))

        df = unpack(map_texts(docs, counts_col, counts_type, text_counts), counts_col)
        df = with_lookup_value(
            df, join_key, broadcast_if_small(boilerplate), blocklist_col
        )
        df = with_struct_fields(df, _remove_lines(F.col(blocklist_col))).drop(
            blocklist_col
        )

        word_count = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * word_count
        )
        exceeds_removal_limit = (
            100 * F.col("n_removed_words") > self.max_removed_percent * word_count
        )
        base_failed = (word_count < self.min_words) | is_repetitive
        return df.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_removal_limit}
        )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a non-empty, ascending array contains ``value``, using binary search.

    Every line of a long text may be blocklisted, so a linear scan per line would be quadratic.
    """

    def advance_lower_bound(low: Column, exponent: Column) -> Column:
        probe = low + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, probe) <= value, probe).otherwise(low)

    exponents = F.sequence(
        F.ceil(F.log2(F.size(sorted_array))).cast("int"), F.lit(0), F.lit(-1)
    )
    return (
        F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance_lower_bound))
        == value
    )


def _remove_lines(blocklist: Column) -> Column:
    """Remove lines whose hash is in the sorted ``blocklist``; return the text and removal counts."""

    def flag_line(line: Column) -> Column:
        in_blocklist = let(
            _line_hash(line), lambda value: _sorted_array_contains(blocklist, value)
        )
        is_blocked = F.coalesce(
            F.when(blocklist.isNotNull(), in_blocklist), F.lit(False)
        )
        return F.struct(line.alias("line"), is_blocked.alias("banned"))

    def drop_flagged_lines(lines: Column) -> Column:
        retained_lines = F.filter(lines, lambda line: ~line["banned"])["line"]
        removed_lines = F.filter(lines, lambda line: line["banned"])["line"]
        removed_word_count = F.regexp_count(
            F.array_join(removed_lines, " "), F.lit(WORD_PATTERN)
        )
        return F.struct(
            F.array_join(retained_lines, "\n").alias("text"),
            F.size(removed_lines).cast("bigint").alias("n_removed_lines"),
            removed_word_count.cast("bigint").alias("n_removed_words"),
        )

    return let(F.transform(_split_lines(), flag_line), drop_flagged_lines)
