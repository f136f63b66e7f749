"""A hierarchical navigable small world (HNSW) graph over one shard (Malkov and Yashunin, 2018).

Searches run in batches, so each step takes only a few vectorized operations. Points are unit
vectors, and similarity is their dot product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

NO_LINK = -1
SEARCH_BATCH_SIZE = 256

_MAX_BATCH_VALUES = 1 << 20


def _chunks(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in chunks to bound memory use."""
    products = np.empty(len(left_rows), left.dtype)
    for chunk in _chunks(len(products), 1 + _MAX_BATCH_VALUES // left.shape[1]):
        pairs = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        products[chunk] = np.einsum("ij,ij->i", *pairs)
    return products


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW index. ``layers`` holds adjacency lists for prefixes of ``points``, top to bottom."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam_width: int) -> "SmallWorld":
        """Build an index from pre-shuffled points, inserting each with up to ``degree`` links.

        Each layer holds ``1 / degree`` of the points in the layer below. These are inserted first,
        so an upper layer is a snapshot of the graph taken after its last point was inserted.
        """
        layer_sizes = [len(points)]
        while layer_sizes[0] > degree:
            layer_sizes.insert(0, layer_sizes[0] // degree)
        links = np.full((len(points), 2 * degree), NO_LINK, np.int32)
        layers, inserted = [], 1
        for size in layer_sizes:
            while inserted < size:
                batch = np.arange(
                    inserted, min(size, inserted + min(inserted, SEARCH_BATCH_SIZE))
                )
                cls(points, [*layers, links])._insert(batch, degree, beam_width)
                inserted += len(batch)
            layers.append(links[:size].copy())
        return cls(points, layers)

    def nearest(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Search the layers top-down for ``beam_width`` approximate nearest neighbors per query."""
        entry_points = np.zeros(len(queries), np.int32)
        for links in self.layers[:-1]:
            entry_points = self._search_layer(links, queries, entry_points, 1)[:, 0]
        return self._search_layer(self.layers[-1], queries, entry_points, beam_width)

    def spread(
        self, queries: np.ndarray, seeds: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a per-query mask of the points reachable from ``seeds``, visiting only points with
        similarity of at least ``threshold``. The result size is not limited by the beam width.
        """
        offsets, neighbors = self._both_ways
        matches = np.zeros((len(queries), len(self.points) + 1), bool)
        visited, reached = matches.copy(), matches.copy()
        visited[:, NO_LINK] = True
        np.put_along_axis(reached, seeds, True, axis=1)
        while len(frontier := np.flatnonzero(reached > visited)):
            visited |= reached
            rows, nodes = np.divmod(frontier, matches.shape[1])
            is_similar = (
                paired_dot_products(queries, rows, self.points, nodes) >= threshold
            )
            rows, nodes = rows[is_similar], nodes[is_similar]
            matches[rows, nodes] = True
            for chunk in _chunks(
                len(nodes), _MAX_BATCH_VALUES // self.layers[-1].shape[1]
            ):
                starts = offsets[nodes[chunk]]
                counts = np.diff(offsets)[nodes[chunk]]
                base_offsets = np.repeat(starts - np.cumsum(counts) + counts, counts)
                targets = neighbors[base_offsets + np.arange(len(base_offsets))]
                reached[np.repeat(rows[chunk], counts), targets] = True
        return matches[:, :NO_LINK]

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR format: offsets and neighbor indices."""
        sources, slots = np.nonzero(self.layers[-1] != NO_LINK)
        targets = self.layers[-1][sources, slots].astype(np.int64)
        count = len(self.points)
        edges = np.union1d(sources * count + targets, targets * count + sources)
        return np.searchsorted(edges, np.arange(count + 1) * count), edges % count

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.einsum("ijk,ik->ij", self.points.take(nodes, axis=0), queries)
        return np.where(nodes == NO_LINK, -np.inf, products)

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run beam search, expanding each beam's nearest unexpanded node until none remain."""
        results = np.full((len(queries), beam_width), NO_LINK, np.int32)
        results[:, 0] = entry_points
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links) + 1), bool)
        expanded = visited.copy()
        visited[active, entry_points] = expanded[:, NO_LINK] = True
        nodes = results.copy()
        scores = self._nearness(queries, results)
        while len(active):
            expanded[active, entry_points] = True
            candidates = np.where(
                visited[active[:, None], links[entry_points]],
                NO_LINK,
                links[entry_points],
            )
            visited[active[:, None], candidates] = True
            nodes = np.hstack([nodes, candidates])
            scores = np.hstack([scores, self._nearness(queries[active], candidates)])
            rows = np.arange(len(active))
            top_k = (
                np.argpartition(scores, -beam_width)[:, -beam_width:]
                + rows[:, None] * nodes.shape[1]
            )
            nodes = nodes.take(top_k)
            scores = scores.take(top_k)

            frontier_scores = np.where(
                expanded[active[:, None], nodes], -np.inf, scores
            )
            slots = frontier_scores.argmax(axis=1)
            has_next = frontier_scores[rows, slots] > -np.inf
            results[active[~has_next]] = nodes[~has_next]
            entry_points = nodes[rows, slots][has_next]
            active = active[has_next]
            nodes = nodes[has_next]
            scores = scores[has_next]
        return results

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbors: int
    ) -> np.ndarray:
        """Select up to ``max_neighbors`` candidates per node, nearest first (HNSW heuristic).

        A candidate is pruned if it is closer to an already selected neighbor than to the node.
        This spreads links across directions and preserves links between clusters.
        """
        rows = np.arange(len(nodes))
        scores = self._nearness(self.points[nodes], candidates)
        vectors = self.points.take(candidates, axis=0)
        pairwise_scores = vectors @ vectors.transpose(0, 2, 1)
        selected = np.empty((len(nodes), max_neighbors), np.int32)
        for slot in range(max_neighbors):
            best = scores.argmax(axis=1)
            has_candidate = scores[rows, best] > -np.inf
            selected[:, slot] = np.where(has_candidate, candidates[rows, best], NO_LINK)
            scores[pairwise_scores[rows, best] > scores] = scores[rows, best] = -np.inf
        return selected

    def _insert(self, batch: np.ndarray, degree: int, beam_width: int) -> None:
        links = self.layers[-1]
        new_points = self.points[batch]
        # Earlier points in this batch are not yet reachable in the graph; add them as candidates.
        batch_scores = np.where(
            batch < batch[:, None], new_points @ new_points.T, -np.inf
        )
        peers = batch[np.argsort(-batch_scores, axis=1)[:, :degree]]
        peers[peers >= batch[:, None]] = NO_LINK
        selected = self._diverse(
            batch, np.hstack([self.nearest(new_points, beam_width), peers]), degree
        )
        links[batch, :degree] = selected
        rows, slots = np.nonzero(selected != NO_LINK)
        self._link_back(selected[rows, slots], batch[rows])

    def _link_back(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add the given links, reselecting neighbors for nodes that exceed the maximum degree."""
        links = self.layers[-1]
        max_degree = links.shape[1]
        order = np.argsort(sources, kind="stable")
        sources, targets = sources[order], targets[order]
        batch_ids, slots = np.divmod(
            np.arange(len(sources)) - np.searchsorted(sources, sources), max_degree
        )
        for batch_id in np.unique(batch_ids):
            in_batch = batch_ids == batch_id
            nodes, rows = np.unique(sources[in_batch], return_inverse=True)
            candidates = np.hstack([links[nodes], np.full_like(links[nodes], NO_LINK)])
            candidates[rows, max_degree + slots[in_batch]] = targets[in_batch]
            candidates = -np.sort(-candidates, axis=1)
            links[nodes] = candidates[:, :max_degree]
            overflow = candidates[:, max_degree] != NO_LINK
            links[nodes[overflow]] = self._diverse(
                nodes[overflow], candidates[overflow], max_degree
            )
