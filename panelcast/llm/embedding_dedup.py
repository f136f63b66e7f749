"""Near-duplicate embedding detection using small-world graphs and exact cosine verification.

The distinct vectors of each label are hash-partitioned into shards of bounded size. The task that
builds a shard's graph also queries it with the shard's own vectors. If a label has multiple shards,
the graph is materialized and queried by every earlier shard, so each pair of vectors is covered
exactly once. A search outputs only link counts and a spanning forest, never pairs or vectors. The
number of searches per label is quadratic in its shard count, so use the largest shards that fit in
a task.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from panelcast.llm.components import connected_components, union_sets
from panelcast.llm.small_world import SEARCH_BATCH_SIZE, SmallWorld, paired_dot_products
from panelcast.llm.workers import prepare_workers
from panelcast.runtime import materialize, choose_num_partitions

_SHARD_KEYS = ("space", "shard")
_SEARCH_KEYS = (*_SHARD_KEYS, "query_shard")
_DIGEST_COLUMNS = ["high_bits", "low_bits"]
_SEARCH_RESULT_SCHEMA = (
    "node bigint, partners bigint, root bigint, beam bigint, recall double"
)

# A search traverses vectors within this multiple of the threshold angle.
_SEARCH_SLACK_FACTOR = 1.25

_log = logging.getLogger(__name__)


def _digest_columns() -> list[Column]:
    """Hash ``space`` and ``vector`` into a 128-bit join key, so joins need not shuffle them."""
    return [
        F.xxhash64(F.lit(name), "space", "vector").alias(name)
        for name in _DIGEST_COLUMNS
    ]


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors that share a label and have a cosine similarity of at least ``threshold``.

    Each shard holds about ``shard_vectors`` vectors, inserted with ``degree`` links and a beam
    width of ``build_beam``. Each search starts with a beam width of ``first_beam`` and doubles it
    until recall on ``audit_queries`` queries reaches ``min_recall``, measured against brute force.
    If the beam width reaches the shard size, the search falls back to a full scan.
    """

    threshold: float = 0.93
    min_recall: float = 0.99
    shard_vectors: int = 8192
    degree: int = 16
    build_beam: int = 40
    first_beam: int = 16
    audit_queries: int = 128
    seed: int = 1234

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return only ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

        ``n_links`` counts the other rows linked to the row, including exact duplicates, and
        ``component_id`` is the minimum id in its connected component. Rows with that id are kept; a
        row with a null id is kept only if its component has no id. A row has no links if its label
        is null, or its vector is null, empty, all zeros or has a null or non-finite element.
        Vectors of different lengths are never linked.
        """
        # Floats widen losslessly later, so keep them in single precision to halve the shuffle size.
        is_float32 = (
            dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
        )
        vector = F.col("embedding").cast(
            "array<float>" if is_float32 else "array<double>"
        )
        is_finite = F.forall(
            vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
        )
        is_valid = F.isnotnull("label") & is_finite & F.exists(vector, lambda x: x != 0)
        space = F.struct("label", F.size(vector).alias("length"))
        vectors_df = embeddings.select(
            "vec_id",
            space.alias("space"),
            vector.alias("vector"),
            is_valid.alias("usable"),
        )
        nodes_df = materialize(
            vectors_df.filter("usable")
            .groupBy("space", "vector")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        digests_df = vectors_df.filter("usable").select("vec_id", *_digest_columns())
        valid_df = digests_df.join(self._verdicts(nodes_df), _DIGEST_COLUMNS)
        invalid_df = vectors_df.filter(~F.col("usable").eqNullSafe(True)).select(
            "vec_id", F.lit(0), "vec_id"
        )
        return (
            valid_df.select("vec_id", "n_links", "component_id")
            .union(invalid_df)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )

    def _verdicts(self, nodes_df: DataFrame) -> DataFrame:
        """Return ``n_links`` and ``component_id`` for each distinct vector, keyed by its digest."""
        results_df = self._search_all(nodes_df)
        audit_stats = results_df.agg(F.max("beam"), F.min("recall")).first()
        _log.info(
            "The widest beam was %s, and the lowest audited recall %s.", *audit_stats
        )

        results_df = results_df.filter(F.isnotnull("node"))
        link_counts_df = results_df.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        members_df = materialize(
            nodes_df.select("node", "copies", "first_id", *_digest_columns())
            .join(link_counts_df, "node", "left")
            .join(
                connected_components(results_df.select("node", "root")), "node", "left"
            )
            .withColumn("root", F.coalesce("root", "node"))
            .withColumn("n_links", F.zeroifnull("partners") + F.col("copies") - 1)
        )
        component_ids_df = materialize(
            members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        assignments_df = members_df.join(component_ids_df, "root")
        return materialize(
            assignments_df.select(*_DIGEST_COLUMNS, "n_links", "component_id")
        )

    def _search_all(self, nodes_df: DataFrame) -> DataFrame:
        """Run all intra-shard and cross-shard searches and return the materialized results."""
        prepare_workers(nodes_df.sparkSession)
        num_shards = F.ceil(F.col("count") / self.shard_vectors).cast("int")
        sizes_df = materialize(
            nodes_df.groupBy("space").count().withColumn("shards", num_shards)
        )
        num_vectors, num_cross_shard_rows = sizes_df.agg(
            F.sum("count"), F.sum(F.expr("count * (shards - 1)"))
        ).first()
        sharded_df = nodes_df.join(sizes_df, "space").select(
            "space",
            F.pmod(F.hash("vector"), F.col("shards")).alias("shard"),
            F.xxhash64("vector").alias("turn"),
            *("shards", "copies", "vector", "node"),
        )
        result_schema = StructType.fromDDL(_SEARCH_RESULT_SCHEMA)
        extra_fields = [
            StructField("links", ArrayType(IntegerType())),
            *result_schema.fields[1:],
        ]
        schema = StructType([*sharded_df.schema, *extra_fields]).toNullable()
        shard_output_df = materialize(
            sharded_df.repartition(self._tasks(nodes_df, num_vectors), *_SHARD_KEYS)
            .groupBy(*_SHARD_KEYS)
            .applyInArrow(lambda table: self._build_and_search(table), schema)
        )
        intra_shard_df = shard_output_df.filter(F.isnull("shard")).select(
            *result_schema.names
        )
        if not num_cross_shard_rows:
            return intra_shard_df
        graphs_df = shard_output_df.filter(F.isnotnull("shard")).select(
            *sharded_df.columns, "links"
        )
        return intra_shard_df.union(
            materialize(
                self._search_between(
                    graphs_df, self._tasks(nodes_df, num_cross_shard_rows)
                )
            )
        )

    def _tasks(self, nodes_df: DataFrame, num_vectors: int | None) -> int:
        """Choose a partition count by links traversed, as a vector costs far more than a plain row."""
        return choose_num_partitions(
            nodes_df.sparkSession, (num_vectors or 0) * self.degree * self.build_beam
        )

    def _search_between(self, graphs_df: DataFrame, num_partitions: int) -> DataFrame:
        shard = F.col("shard")
        last_shard = F.col("shards") - 1
        earlier_shards = F.sequence(F.lit(0), shard - 1)
        targets = graphs_df.filter(shard > 0).withColumn(
            "query_shard", F.explode(earlier_shards)
        )
        queries = (
            graphs_df.filter(shard < last_shard)
            .drop("links")
            .withColumn("query_shard", shard)
        )
        queries = queries.withColumn(
            "shard", F.explode(F.sequence(shard + 1, last_shard))
        )
        targets, queries = (
            df.toDF(*df.columns)
            .repartition(num_partitions, *_SEARCH_KEYS)
            .groupBy(*_SEARCH_KEYS)
            for df in (targets, queries)
        )
        return targets.cogroup(queries).applyInArrow(
            lambda a, b: self.search(a, b), _SEARCH_RESULT_SCHEMA
        )

    def _build_and_search(self, table: pa.Table) -> pa.Table:
        """Build a shard's graph and query it with the shard's own vectors.

        Returns the graph rows if the vector space has multiple shards, followed by the search
        results, which have a null ``shard``.
        """
        graph = self.build_graph(table)
        shared_graph = graph.filter(pc.greater(graph["shards"], 1))
        return pa.concat_tables(
            [shared_graph, self.search(graph, graph)], promote_options="default"
        )

    def build_graph(self, table: pa.Table) -> pa.Table:
        """Return a shard's rows with their adjacency lists in ``links``, bottom layer first."""
        table = table.sort_by("turn")
        points = _unit_vectors(table).astype(np.float32)
        layers = SmallWorld.build(points, self.degree, self.build_beam).layers[::-1]
        links = [
            np.concatenate([layer[point] for layer in layers if point < len(layer)])
            for point in range(len(points))
        ]
        return table.append_column("links", pa.array(links))

    def _stored_graph(self, table: pa.Table, points: np.ndarray) -> SmallWorld:
        width = 2 * self.degree
        lengths = pc.list_value_length(table["links"]).to_numpy()
        layer_links = (
            pc.list_slice(table["links"], start, start + width)
            for start in range(0, lengths[0], width)
        )
        layers = [
            pc.list_flatten(links).to_numpy().reshape(-1, width)
            for links in layer_links
        ]
        return SmallWorld(points.astype(np.float32), layers[::-1])

    def search(self, targets: pa.Table, queries: pa.Table) -> pa.Table:
        """Query a shard's graph with the vectors of the same or another shard.

        Returns each linked ``node`` with its link count for this search (``partners``) and the
        ``root`` of its local component. An extra row with a null ``node`` reports the recall audit.
        Returns no rows if either shard is empty.
        """
        if not len(targets) or not len(queries):
            return pa.table({})
        targets = targets.sort_by("turn")
        queries = queries.sort_by("turn")
        is_same_shard = targets["node"][0] == queries["node"][0]
        target_vectors = _unit_vectors(targets)
        query_vectors = _unit_vectors(queries)
        graph = self._stored_graph(targets, target_vectors)
        beam_width, recall = self.audited_beam(
            graph, query_vectors.astype(np.float32), is_same_shard
        )

        tables = [targets] if is_same_shard else [targets, queries]
        nodes, copy_counts = (
            np.concatenate([table[c] for table in tables]) for c in ("node", "copies")
        )
        indices = np.arange(len(nodes))
        roots = indices.copy()
        link_counts = np.zeros(len(nodes), np.int64)
        for start in range(0, len(query_vectors), SEARCH_BATCH_SIZE):
            batch = query_vectors[start : start + SEARCH_BATCH_SIZE]
            query_indices = indices[len(nodes) - len(query_vectors) + start :][
                : len(batch)
            ]
            candidate_mask = self.candidates(
                graph,
                batch.astype(np.float32),
                beam_width,
                query_indices if is_same_shard else None,
            )
            batch_rows, right = np.nonzero(
                candidate_mask
                & (indices[: len(target_vectors)] < query_indices[:, None])
            )
            is_match = (
                paired_dot_products(batch, batch_rows, target_vectors, right)
                >= self.threshold
            )
            left = query_indices[batch_rows[is_match]]
            right = right[is_match]
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            union_sets(roots, left, right)

        links = pa.table({"node": nodes, "partners": link_counts, "root": nodes[roots]})
        audit = pa.table({"beam": [beam_width], "recall": [recall]})
        return pa.concat_tables(
            [links.filter(link_counts > 0), audit], promote_options="default"
        )

    def candidates(
        self,
        graph: SmallWorld,
        queries: np.ndarray,
        beam_width: int,
        query_indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a mask of candidate neighbors for each query.

        ``query_indices`` gives each query's position in the graph, if the queries are part of it.
        """
        min_similarity = (
            math.cos(min(math.pi, _SEARCH_SLACK_FACTOR * math.acos(self.threshold)))
            - 1e-4
        )
        if beam_width >= len(graph.points):
            return queries @ graph.points.T >= min_similarity
        seeds = graph.nearest(queries, beam_width)
        return graph.spread(
            queries,
            seeds if query_indices is None else np.column_stack([seeds, query_indices]),
            min_similarity,
        )

    def audited_beam(
        self, graph: SmallWorld, queries: np.ndarray, is_same_shard: bool
    ) -> tuple[int, float]:
        """Return the smallest beam width that passes the recall audit, and its recall.

        When duplicates are rare, sampled queries have no true neighbors and would pass trivially.
        The audit therefore adds hard queries: graph points rotated almost to the threshold angle.
        Both sets must pass on both overall pair recall and mean per-query recall.
        """
        rng = np.random.default_rng(self.seed)
        sample_indices = rng.permutation(len(queries))[: self.audit_queries]
        anchors = graph.points[rng.integers(len(graph.points), size=self.audit_queries)]
        query_sets = [
            queries[sample_indices],
            _rotate_randomly(anchors, 0.99 * math.acos(self.threshold), rng),
        ]
        truth_masks = [
            query_set @ graph.points.T >= self.threshold for query_set in query_sets
        ]
        if is_same_shard:
            truth_masks[0][np.arange(len(sample_indices)), sample_indices] = False

        beam_width = self.first_beam
        while True:
            candidate_masks = (
                self.candidates(graph, query_set, beam_width)
                for query_set in query_sets
            )
            recall = min(map(_recall, candidate_masks, truth_masks))
            if recall >= self.min_recall or beam_width >= len(graph.points):
                return beam_width, recall
            beam_width *= 2


def _rotate_randomly(
    points: np.ndarray, angle: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector by ``angle`` in a random direction."""
    orthogonal = rng.normal(size=points.shape)
    orthogonal -= points * np.sum(orthogonal * points, axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
    return (math.cos(angle) * points + math.sin(angle) * orthogonal).astype(np.float32)


def _recall(found: np.ndarray, truth: np.ndarray) -> float:
    hits = (found & truth).sum(axis=1)
    expected = truth.sum(axis=1)
    if not expected.any():
        return 1.0
    return float(
        min(
            hits.sum() / expected.sum(),
            np.mean(hits[expected > 0] / expected[expected > 0]),
        )
    )
