"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm import jobs
from panelcast.llm.components import connected_components
from panelcast.llm.hamming_join import (
    HammingJoin,
    compute_pivot_distances,
    iter_candidate_pairs,
)
from panelcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from panelcast.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import rows_of


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bit_counts = (column.count("1") for column in zip(*hashes, strict=True))
    return sum(
        (2 * count > len(hashes)) << (63 - position)
        for position, count in enumerate(bit_counts)
    )


def reference_groups(rows: list) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    close_pairs = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    groups = find_connected_components(range(len(rows)), close_pairs)
    ids = {
        n: {rows[member][0] for member in group} - {None} for n, group in groups.items()
    }
    return [
        (row[0], f"{fingerprints[n]:016x}", min(ids[n], default=None))
        for n, row in enumerate(rows)
    ]


def assert_groups_match_reference(actual, rows):
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(
        reference_groups(rows), key=repr
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_groups_match_reference(jobs.simhash_groups(spark, sample_dir), rows)


def test_edge_case_and_near_duplicate_groups_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{make_text(5, 300)} {make_text(n, n % 5)}") for n in range(60)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "root"
    )
    assert len({row[2] for row in reference_groups(rows[-60:])}) < 30
    assert_groups_match_reference(find_near_duplicate_groups(docs), rows)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (make_text(seed, 400) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, a.upper()),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (2, d),
        (3, d),
    ]
    rows += [(7, ""), (7, None), (8, " ")]
    docs = with_conflicting_columns(
        documents(spark, rows), "_id", "_bits", "row", "fingerprint"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert {row[:2] for row in deduplicated.collect()} == {
        (5, a),
        (5, b),
        (None, c),
        (2, d),
        (7, None),
    }
    assert deduplicated.count() == 5


def test_pivot_filter_prunes_most_distant_pairs_without_false_negatives():
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 1 << 64, 500, np.uint64)
    fingerprints = np.concatenate(
        [
            fingerprints,
            fingerprints ^ (np.uint64(7) << rng.integers(0, 62, 500, np.uint64)),
        ]
    )
    distances = compute_pivot_distances(
        fingerprints, rng.integers(0, 1 << 64, 24, np.uint64)
    )
    batches = (zip(*batch, strict=True) for batch in iter_candidate_pairs(distances, 3))
    candidates = {tuple(sorted(pair)) for batch in batches for pair in batch}
    assert candidates >= {(n, n + 500) for n in range(500)} and len(candidates) < 520


@pytest.mark.parametrize("limit", [0, 3])
def test_partitioning_dense_cluster_preserves_connectivity(spark, limit):
    rng = random.Random(1)
    cluster = {
        -1 ^ sum(1 << bit for bit in rng.sample(range(0, 56, 2), 5)) for _ in range(400)
    }
    values = cluster | {rng.getrandbits(63) for _ in range(200)}
    df = create_local_df(spark, [(value,) for value in values], "fingerprint bigint")
    hamming_join = HammingJoin(max_distance=limit, table_rows=30, cell_rows=40)
    assert (
        hamming_join.cells(df).groupBy("cell").count().agg(F.max("count")).first()[0]
        <= 40
    )
    pairs = itertools.combinations(values, 2)
    close_pairs = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= limit]
    assert find_connected_components(
        values, hamming_join.spanning_links(df).collect()
    ) == find_connected_components(values, close_pairs)


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(-100, 100), 200)
    edges = [
        *itertools.pairwise(chain),
        *((900, n) for n in range(500, 800)),
        (1000, 1000),
    ]
    roots = connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint")
    )
    expected = [(n, -100) for n in range(-99, 100)] + [
        (n, 500) for n in [*range(501, 800), 900]
    ]
    assert rows_of(roots) == expected
