"""Near-duplicate detection with SimHash (Charikar, 2002). Text is scanned but never collected."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.batches import map_texts
from panelcast.llm.columns import unique_column_name
from panelcast.llm.components import connected_components
from panelcast.llm.hamming_join import HammingJoin
from panelcast.operators.joins import broadcast_if_small
from panelcast.runtime import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
DEFAULT_HAMMING_JOIN = HammingJoin(max_distance=3)

# Maximum shingles per batch, so the 16-bit vote counts cannot overflow.
_VOTE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64, and a bit is set if it is set in more than half of the hashes. Shorter text forms a
    single shingle, and text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = zip(
        *(islice(words, offset, None) for offset in range(width)), strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def _with_fingerprint(
    docs: DataFrame, output_col: str, shingle_words: int
) -> DataFrame:
    return map_texts(
        docs, output_col, pa.int64(), partial(fingerprint, shingle_words=shingle_words)
    )


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, hamming_join: HammingJoin
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``root`` (its group's min fingerprint)."""
    fingerprinted = _with_fingerprint(
        docs.select("doc_id", "text"), "fingerprint", shingle_words
    )
    members = materialize(fingerprinted.drop("text"))
    distinct_fingerprints = materialize(members.select("fingerprint").distinct())
    roots = connected_components(hamming_join.spanning_links(distinct_fingerprints))
    return members.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    hamming_join: HammingJoin = DEFAULT_HAMMING_JOIN,
) -> DataFrame:
    """Return only ``doc_id``, a hexadecimal ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum non-null id in the document's connected component of similar
    fingerprints, including the document itself. Null and blank texts all have fingerprint 0, so
    they form one group. Fingerprints are deduplicated before the similarity search.
    """
    members = materialize(_cluster_by_fingerprint(docs, shingle_words, hamming_join))
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    hex_hash = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return members.join(component_ids, "root").select(
        "doc_id", hex_hash.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    hamming_join: HammingJoin = DEFAULT_HAMMING_JOIN,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ``doc_id``.

    Null ids sort last. Ties on id are broken by the smallest fingerprint, then by the smallest
    text.
    """
    members = materialize(_cluster_by_fingerprint(docs, shingle_words, hamming_join))
    first_member = F.min(
        F.struct(F.isnull("doc_id").alias("last"), "doc_id", "fingerprint")
    )
    id_col, canonical_hash_col, hash_col = (
        unique_column_name(docs, stem) for stem in ("id", "kept_bits", "bits")
    )
    canonical_keys = materialize(
        members.groupBy("root")
        .agg(first_member.alias("first"))
        .select(
            F.col("first.doc_id").alias(id_col),
            F.col("first.fingerprint").alias(canonical_hash_col),
        )
    )
    same_id = F.col("doc_id").eqNullSafe(F.col(id_col))
    id_counts = materialize(members.groupBy("doc_id").count())
    is_ambiguous = (F.col("count") > 1) | F.isnull("doc_id")

    # Usually few documents are dropped, so their ids are the likelier set to fit in a broadcast.
    ids_to_drop = (
        id_counts.join(canonical_keys, same_id & ~is_ambiguous, "left_anti")
        .select("doc_id")
        .toDF(id_col)
    )
    should_drop = F.col("doc_id") == F.col(id_col)
    deduplicated = docs.join(
        broadcast_if_small(materialize(ids_to_drop)), should_drop, "left_anti"
    )
    deduplicated = deduplicated.filter(F.isnotnull("doc_id"))
    ambiguous_keys = materialize(
        canonical_keys.join(id_counts.filter(is_ambiguous), same_id, "left_semi")
    )
    if ambiguous_keys.isEmpty():
        return deduplicated

    candidates = docs.join(
        materialize(ambiguous_keys.select(id_col).distinct()), same_id, "left_semi"
    )
    return deduplicated.union(
        _with_fingerprint(candidates, hash_col, shingle_words)
        .join(
            ambiguous_keys,
            same_id & (F.col(hash_col) == F.col(canonical_hash_col)),
            "left_semi",
        )
        .groupBy(hash_col)
        .agg(F.min_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
        .drop(hash_col)
    )
