"""Grouping genetic algorithm (Falkenauer, 1996) that bin-packs one shard on one island.

A packing is an array mapping each item to a bin id. Bin ids are contiguous and start at 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 24
_MUTATED_BINS = 4


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``."""

    lengths: np.ndarray
    capacity: int
    chance: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Rank by fewest bins, then most uneven loads, as a near-empty bin is easier to eliminate."""
        loads = self.fills(packing)
        return len(loads), -float(np.square(loads).sum())

    def fewest_bins(self) -> int:
        """Return a lower bound on the bin count, from total length and items over half capacity."""
        volume_bound = -(-int(self.lengths.sum()) // self.capacity)
        return max(volume_bound, np.count_nonzero(2 * self.lengths > self.capacity))

    def best_fit(self, partial_packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Complete a packing by placing unassigned items, longest first, in the tightest bin.

        ``noise`` randomly perturbs the item order to add diversity.
        """
        packing = partial_packing.copy()
        is_assigned = packing != _UNASSIGNED
        loads = np.bincount(packing[is_assigned], self.lengths[is_assigned]).astype(
            np.int64
        )
        packing[is_assigned] = (np.cumsum(loads > 0) - 1)[packing[is_assigned]]
        free_space = self.capacity - loads[loads > 0]

        items = np.flatnonzero(~is_assigned)
        noisy_lengths = self.lengths[items] * self.chance.lognormal(
            0, noise, len(items)
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]

        # Encode each bin as free_space * stride + bin id, so binary search finds the tightest fit.
        stride, num_bins = len(packing), len(free_space)
        open_bins = np.sort(
            (free_space * stride + np.arange(num_bins))[free_space > 0]
        ).tolist()
        assignments = []
        for scaled_length in (self.lengths[items].astype(np.int64) * stride).tolist():
            index = bisect_left(open_bins, scaled_length)
            if index < len(open_bins):
                bin_key = open_bins.pop(index) - scaled_length
            else:
                bin_key = self.capacity * stride + num_bins - scaled_length
                num_bins = num_bins + 1
            assignments.append(bin_key % stride)
            if bin_key >= stride:
                insort(open_bins, bin_key)
        packing[items] = assignments
        return packing

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then increasingly noisy variants."""
        unassigned = np.full(len(self.lengths), _UNASSIGNED, np.int32)
        return [self.best_fit(unassigned, noise) for noise in np.linspace(0, 0.5, size)]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting whole, well-filled ``donor`` bins into ``receiver``.

        Bins are sampled from the donor's fuller half, weighted by the free space in the receiver
        bins that hold their items. Receiver bins containing an injected item are removed, and their
        remaining items are reinserted with best fit.
        """
        donor_loads = self.fills(donor)
        free_space = self.capacity - self.fills(receiver)
        weights = np.bincount(donor, free_space[receiver]) * (
            donor_loads >= np.median(donor_loads)
        )
        is_injected = self._draw(weights, _INJECTED_BINS)[donor]
        is_removed = np.bincount(receiver, is_injected) > 0
        child = np.where(is_removed[receiver], _UNASSIGNED, receiver)
        child[is_injected] = len(free_space) + donor[is_injected]
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few bins, sampled by free space, and reinsert their items with best fit."""
        is_removed = self._draw(self.capacity - self.fills(packing), _MUTATED_BINS)
        return self.best_fit(
            np.where(is_removed[packing], _UNASSIGNED, packing), noise=0.3
        )

    def evolve(
        self, population: list[np.ndarray], size: int, max_iter: int
    ) -> list[np.ndarray]:
        """Evolve for up to ``max_iter`` iterations and return the top ``size`` packings, best first.

        Stops early at the lower bound. A child replaces the worst packing if its cost is lower and
        unique in the population.
        """
        packings_by_cost = {self.cost(packing): packing for packing in population}
        lower_bound = self.fewest_bins()
        for _ in range(max_iter):
            ranking = sorted(packings_by_cost)[:size]
            if ranking[0][0] <= lower_bound:
                break
            packings_by_cost = {cost: packings_by_cost[cost] for cost in ranking}
            *tournament, donor_rank = self.chance.integers(len(ranking), size=3)
            offspring = self.cross(
                packings_by_cost[ranking[min(tournament)]],
                packings_by_cost[ranking[donor_rank]],
            )
            for child in (offspring, self.mutate(offspring)):
                packings_by_cost.setdefault(self.cost(child), child)
        return [packings_by_cost[cost] for cost in sorted(packings_by_cost)[:size]]

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Sample 1 to ``max_bins`` bins in proportion to ``weights`` and return a boolean mask."""
        keys = weights / self.chance.exponential(size=len(weights))
        count = min(len(keys), self.chance.integers(1, max_bins + 1))
        return (keys >= np.partition(keys, -count)[-count]) & (weights > 0)
