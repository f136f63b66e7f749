"""Tests that packing places every token exactly once and that the genetic search beats best-fit."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import jobs
from panelcast.llm.bin_evolution import Island
from panelcast.llm.packing import GeneticPacker, assemble_sequences, chunk_documents
from panelcast.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import rows_of


def make_triplet_lengths(num_bins: int, seed: int = 0) -> list[int]:
    """Generate triplets of lengths that each exactly fill a bin of 100. Best-fit needs more bins."""
    rng = random.Random(seed)
    pairs = [(rng.randint(36, 49), rng.randint(25, 30)) for _ in range(num_bins)]
    return [length for a, b in pairs for length in (a, b, 100 - a - b)]


def make_island(lengths: list[int], seed: int = 0) -> Island:
    return Island(np.array(lengths, np.int32), 100, np.random.default_rng(seed))


def validate_and_count_sequences(chunks: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=60), st.integers(0, 99))
def test_crossover_and_mutation_produce_valid_packings(lengths, seed):
    island = make_island(lengths, seed)
    first, *_, last = island.founders(3)
    for child in (
        first,
        island.cross(first, last),
        island.cross(last, first),
        island.mutate(last),
    ):
        assert 0 < island.fills(child).min() <= island.fills(child).max() <= 100
        assert island.cost(child)[0] >= island.fewest_bins()


def test_crossover_inherits_whole_bin_and_reinserts_displaced_items():
    island = make_island([50, 40, 30, 30, 25, 25])
    child = island.cross(np.array([0, 0, 1, 1, 1, 2]), np.array([0, 1, 1, 1, 0, 0]))
    assert island.fills(child).tolist() == [100, 100]


def test_best_packing_migrates_to_next_island():
    packer = GeneticPacker(capacity=100, islands=3)
    table = pa.table(
        {
            "shard": [0],
            "island": [2],
            "lengths": [np.array(make_triplet_lengths(20), np.int32)],
        }
    )
    migrant, *population = packer.breed(table, epoch=0).to_pylist()
    assert migrant["island"] == 0 and {row["island"] for row in population} == {2}
    assert migrant["cost"] == min(row["cost"] for row in population)


def test_genetic_packer_beats_best_fit_regardless_of_partitioning(spark):
    lengths = make_triplet_lengths(60)
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    chunks = create_local_df(spark, rows, "doc_id bigint, piece int, length bigint")
    packer = GeneticPacker(capacity=100, shard_pieces=90)
    packed = packer.pack(chunks).collect()
    best_fit_bins = make_island(lengths).founders(1)[0].max() + 1
    assert 60 <= validate_and_count_sequences(packed, 100) <= best_fit_bins - 3
    assert sorted(packed) == sorted(packer.pack(chunks.repartition(3)).collect())


def test_sequences_preserve_tokens_of_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "piece", "pieces", "length"
    )
    chunks = chunk_documents(docs, jobs.word_encoding(0), capacity=500)
    packed = GeneticPacker(capacity=500).pack(
        with_conflicting_columns(chunks, "offset", "rank", "room")
    )
    expected = [
        (doc_id, start, [*ids, 0][start : start + 500])
        for (doc_id, _), ids in zip(
            EDGE_CASE_ROWS,
            reference_token_ids(t for _, t in EDGE_CASE_ROWS),
            strict=True,
        )
        for start in range(0, len(ids) + 1, 500)
    ]
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    placements = packed.collect()
    actual = [
        (p.doc_id, p.start, sequences[p.sequence_id][p.offset :][: p.length])
        for p in placements
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert validate_and_count_sequences(placements, 500) == len(sequences)
    assert {(chunk.rank, chunk["_row"]) for chunk in placements} == {("rank", "_row")}


def test_chunks_with_invalid_lengths_are_left_unassigned(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 101), (4, 0, 100)]
    chunks = create_local_df(spark, rows, "doc_id bigint, piece int, length bigint")
    placements = [row[3:] for row in rows_of(GeneticPacker(capacity=100).pack(chunks))]
    assert placements == [(None, None)] * 3 + [(0, 0)]


def test_sample_packing_is_within_one_sequence_of_lower_bound(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    ids_by_doc = dict(
        zip(
            (d.doc_id for d in docs),
            reference_token_ids(d.text for d in docs),
            strict=True,
        )
    )
    plan = jobs.packing_plan(spark, sample_dir).collect()
    for chunk in plan:
        token_ids = np.array([*ids_by_doc[chunk.doc_id], 0], "<u4")[
            chunk.piece * 2048 :
        ][:2048]
        assert (chunk.length, chunk.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids),
        )
    total_tokens = sum(len(token_ids) + 1 for token_ids in ids_by_doc.values())
    assert sum(chunk.length for chunk in plan) == total_tokens
    assert validate_and_count_sequences(plan, 2048) <= total_tokens // 2048 + 2
