"""Per-island operators of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item in a pool to its bin id. Bin ids are contiguous and start at 0.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1

# Maximum number of bins injected per crossover and emptied per mutation.
_INJECTED_BINS = 4
_EMPTIED_BINS = 8

# Maximum swaps with shorter items per child. After that, an item that doesn't fit opens a new bin.
_NUM_SWAPS = 32


class Island:
    """Evolves a population of packings for one pool of items."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = max(
            -(-lengths.sum() // capacity), np.count_nonzero(2 * lengths > capacity)
        )

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favors fewer bins, then uneven loads, since a nearly empty bin is easiest to eliminate."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def found(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing (a floor on solution quality) and noisy variants."""
        return [
            self._best_fit(np.full(len(self.lengths), _UNPLACED), blur=0.002 * i)
            for i in range(size)
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Generate one child per generation and return the best ``size`` distinct packings, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            ranking = sorted(by_cost)[:size]
            if ranking[0][0] <= self.fewest_bins:
                break
            by_cost = {cost: by_cost[cost] for cost in ranking}
            # Select each parent by binary tournament.
            winners = self.random.integers(len(ranking), size=(2, 2)).min(axis=1)
            receiver, donor = (by_cost[ranking[rank]] for rank in winners)
            child = self._best_fit(self._mutate(self.cross(receiver, donor)), blur=0.1)
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject whole, well-filled donor bins and empty the receiver bins that held their items."""
        donor_loads = self.fills(donor)[donor]
        receiver_loads = self.fills(receiver)[receiver]
        candidates = np.flatnonzero(
            (donor_loads > receiver_loads) & (donor_loads >= donor_loads.mean())
        )
        injected = np.isin(donor, donor[self._draw(candidates, _INJECTED_BINS)])
        child = np.where(np.isin(receiver, receiver[injected]), _UNPLACED, receiver)
        child[injected] = donor[injected] + len(self.lengths)
        return child

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few bins, sampled in proportion to their unused capacity."""
        loads = self.fills(packing)
        waste = np.where(loads > 0, self.capacity - loads, 0)
        if not waste.any():
            return packing
        emptied = self.random.choice(
            len(loads),
            self.random.integers(1, _EMPTIED_BINS + 1),
            p=waste / waste.sum(),
        )
        return np.where(np.isin(packing, emptied), _UNPLACED, packing)

    def _best_fit(self, packing: np.ndarray, blur: float) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing. ``blur`` scales the random noise in the sort order."""
        used = self.fills(packing) > 0
        packing = np.append(np.cumsum(used) - 1, _UNPLACED)[packing]
        num_items = len(packing)
        num_bins = int(used.sum())
        slack = np.zeros(num_items + 1, np.int64)
        slack[:num_bins] = self.capacity - self.fills(packing)
        # Encode each bin's remaining capacity and id in one key, so bisecting a sorted list finds the best fit.
        bin_keys = np.sort(slack[:num_bins] * num_items + np.arange(num_bins)).tolist()

        def place_item(item: int, position: int, added_load: int) -> None:
            bin_slack, bin_id = divmod(bin_keys.pop(position), num_items)
            packing[item], slack[bin_id] = bin_id, bin_slack - added_load
            insort(bin_keys, (bin_slack - added_load) * num_items + bin_id)

        unplaced = np.flatnonzero(packing == _UNPLACED)
        noisy_lengths = self.lengths[unplaced] * self.random.normal(
            1, blur, len(unplaced)
        )
        swaps_left = _NUM_SWAPS if num_bins else 0
        for item in unplaced[np.argsort(-noisy_lengths, kind="stable")].tolist():
            length = int(self.lengths[item])
            while (position := bisect_left(bin_keys, length * num_items)) == len(
                bin_keys
            ):
                evicted = self._tradable(packing, slack, length) if swaps_left else None
                if evicted is None:
                    bin_keys.append(self.capacity * num_items + num_bins)
                    num_bins += 1
                else:
                    bin_id, evicted_length = int(packing[evicted]), int(
                        self.lengths[evicted]
                    )
                    place_item(
                        item,
                        bisect_left(bin_keys, slack[bin_id] * num_items + bin_id),
                        length - evicted_length,
                    )
                    packing[evicted] = _UNPLACED
                    item, length, swaps_left = evicted, evicted_length, swaps_left - 1
            place_item(item, position, length)
        return packing

    def _tradable(
        self, packing: np.ndarray, slack: np.ndarray, length: int
    ) -> int | None:
        """Return the shortest placed item that a longer item of ``length`` can replace within capacity, or None."""
        candidates = np.flatnonzero(
            (self.lengths < length) & (self.lengths + slack[packing] >= length)
        )
        return (
            int(candidates[self.lengths[candidates].argmin()])
            if len(candidates)
            else None
        )

    def _draw(self, items: np.ndarray, max_samples: int) -> np.ndarray:
        return (
            self.random.choice(items, self.random.integers(1, max_samples + 1))
            if len(items)
            else items
        )
