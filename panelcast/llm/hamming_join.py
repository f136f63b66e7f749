"""Hamming-distance similarity join on 64-bit fingerprints, using pivot distance tables.

A pivot table holds each fingerprint's Hamming distances to a set of reference fingerprints (the
pivots). By the triangle inequality, a pair cannot match if its distances to any pivot differ by
more than the maximum distance. Only pairs that pass this filter for every pivot are verified.

Searching a single table for the whole corpus would take quadratic time, and pivot distances
cluster too tightly around 32 to serve as partition keys. Fingerprints are therefore first bucketed
into many small tables by blocks of their bits, such that every matching pair shares at least one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import union_sets
from panelcast.llm.workers import prepare_workers
from panelcast.operators.joins import union_all
from panelcast.runtime import materialize, choose_num_partitions

_BAND_ROWS = 256


def compute_pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return a Hamming distance matrix with one row per pivot and one column per fingerprint."""
    return np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)


def iter_candidate_pairs(
    distances: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of column index pairs that differ by at most ``max_distance`` on every pivot.

    Columns are sorted by distance to the first pivot, so each is compared only with a nearby band.
    """
    order = np.argsort(distances[0], kind="stable")
    distances = np.ascontiguousarray(distances[:, order])
    for start in range(0, len(order), _BAND_ROWS):
        batch = distances[:, start : start + _BAND_ROWS]
        band = distances[
            :,
            start : np.searchsorted(
                distances[0], int(batch[0, -1]) + max_distance, side="right"
            ),
        ]
        max_diff = np.zeros((batch.shape[1], band.shape[1]), np.int8)
        for batch_distances, band_distances in zip(batch, band, strict=True):
            np.maximum(
                max_diff,
                np.abs(batch_distances[:, None] - band_distances),
                out=max_diff,
            )
        left, right = np.nonzero(max_diff <= max_distance)
        upper_triangle = left < right
        yield order[start + left[upper_triangle]], order[start + right[upper_triangle]]


@dataclass(frozen=True)
class HammingJoin:
    """An exact search for fingerprints that differ in at most ``max_distance`` bits.

    The other settings only affect performance: each table uses ``pivots`` pivots and holds
    ``table_rows`` fingerprints on average, and cells larger than ``cell_rows`` are split further.
    """

    max_distance: int = 3
    pivots: int = 24
    table_rows: int = 512
    cell_rows: int = 2048
    seed: int = 42

    def spanning_links(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``left``, ``right`` edges with the same connected components as all matching pairs.

        ``fingerprints`` must be materialized, with distinct bigint values in ``fingerprint``. Each
        pivot table emits at most one edge per row, regardless of how many pairs match.
        """
        prepare_workers(fingerprints.sparkSession)
        num_entries = fingerprints.count() * (self.max_distance + 1)
        num_tables = max(1, math.ceil(num_entries / self.table_rows))
        num_partitions = choose_num_partitions(
            fingerprints.sparkSession, num_entries, self.table_rows
        )
        return (
            self.cells(fingerprints)
            .select(F.pmod("cell", F.lit(num_tables)).alias("table"), "fingerprint")
            .repartition(num_partitions, "table")
            .groupBy("table")
            .applyInArrow(
                lambda table: self._link_table(table), "left bigint, right bigint"
            )
        )

    def cells(self, fingerprints: DataFrame) -> DataFrame:
        """Bucket fingerprints into cells of bounded size, so that every matching pair shares one.

        Returns ``cell``, ``fingerprint`` rows. The bits that vary within a cell are divided into
        ``max_distance + 1`` blocks, so by the pigeonhole principle a matching pair agrees on a whole
        block. Each split fixes more bits, so even a dense cluster of near-duplicates is eventually
        split up.
        """
        root_cell_df = fingerprints.select(F.lit(0).alias("cell"), "fingerprint")
        num_blocks = self.max_distance + 1
        masks = [
            sum(1 << bit for bit in range(offset, 64, num_blocks))
            for offset in range(num_blocks)
        ]
        members_df = _split_cells(
            root_cell_df, F.lit(np.array(masks, np.uint64).view(np.int64))
        )
        finished_dfs = []
        while True:
            varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
            oversized_df = materialize(
                members_df.groupBy("cell")
                .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
                .filter(
                    (F.col("size") > self.cell_rows)
                    & (F.bit_count("varying") >= num_blocks)
                )
                .select(
                    "cell", _block_masks(F.col("varying"), num_blocks).alias("masks")
                )
            )
            if oversized_df.isEmpty():
                return union_all([*finished_dfs, members_df])
            finished_dfs.append(members_df.join(oversized_df, "cell", "left_anti"))
            members_df = materialize(
                _split_cells(members_df.join(oversized_df, "cell"), F.col("masks"))
            )

    def _link_table(self, table: pa.Table) -> pa.Table:
        signed = np.unique(table["fingerprint"].to_numpy())
        unsigned = signed.view(np.uint64)
        pivots = np.random.default_rng(self.seed).integers(
            0, 1 << 64, self.pivots, np.uint64
        )
        roots = np.arange(len(unsigned))
        for left, right in iter_candidate_pairs(
            compute_pivot_distances(unsigned, pivots), self.max_distance
        ):
            is_match = (
                np.bitwise_count(unsigned[left] ^ unsigned[right]) <= self.max_distance
            )
            union_sets(roots, left[is_match], right[is_match])
        is_non_root = roots != np.arange(len(unsigned))
        return pa.table(
            {"left": signed[is_non_root], "right": signed[roots[is_non_root]]}
        )


def _block_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``num_blocks`` masks."""
    one = F.lit(1).cast("bigint")
    all_bits = F.array(*(F.shiftleft(one, bit) for bit in range(64)))
    set_bits = F.filter(all_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % num_blocks == block)
        return F.aggregate(block_bits, one - 1, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)


def _split_cells(members_df: DataFrame, masks: Column) -> DataFrame:
    """Replicate each fingerprint into one sub-cell per mask, keyed by its masked bits."""
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return members_df.withColumn("mask", F.explode(masks)).select(
        F.xxhash64("cell", "mask", masked_bits).alias("cell"), "fingerprint"
    )
