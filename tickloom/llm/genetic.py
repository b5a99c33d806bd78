"""A single island of an island-model grouping genetic algorithm for bin packing.

Genes are whole bins (Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing", 1996). A packing is an array
that maps each item to its bin. Bins are numbered from 0 and none is empty.
"""

from bisect import bisect_left, insort

import numpy as np

# Maximum number of item pairs to try when looking for one that fills a bin better than the best single item.
_MAX_PAIR_ATTEMPTS = 24

# Even the smallest search step may select up to this many bins.
_MIN_SEARCH_RANGE = 6

# Standard deviation of the noise added to the log sizes when ordering items for the initial population.
_INITIAL_POPULATION_NOISE = 0.3


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth L2 lower bound on the number of bins.

    For any k up to half the capacity, an item larger than ``capacity - k`` cannot share a bin with an item of size k
    or more.
    """
    sorted_sizes = np.sort(sizes)
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_sizes)])
    thresholds = np.arange(capacity // 2 + 1)
    small_end = np.searchsorted(sorted_sizes, thresholds)
    large_start = np.searchsorted(sorted_sizes, capacity - thresholds, "right")
    bounds = (
        len(sorted_sizes)
        - large_start
        + -(-(prefix_sums[large_start] - prefix_sums[small_end]) // capacity)
    )
    return int(max(bounds.max(), np.count_nonzero(2 * sorted_sizes > capacity)))


class Island:
    """Evolves a population of packings for one set of items. Results are deterministic for a given ``seed``."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]):
        self._sizes, self._capacity = sizes, capacity
        self._random = np.random.default_rng(seed)
        self._bound = bin_count_lower_bound(sizes, capacity)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favors fewer bins, then uneven loads, which make the emptiest bin easier to eliminate."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, count: int) -> list[np.ndarray]:
        """Create an initial population of best-fit packings, each from a randomly perturbed descending item order."""
        return [
            self.best_fit(np.full(len(self._sizes), -1), _INITIAL_POPULATION_NOISE)
            for _ in range(count)
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Return the ``population_size`` fittest packings, best first, after generating ``num_offspring`` offspring.

        Stops early once a packing is provably optimal.
        """
        packings_by_cost = dict(
            sorted({self.cost(packing): packing for packing in population}.items())[
                :population_size
            ]
        )
        for _ in range(num_offspring):
            costs = sorted(packings_by_cost)
            if costs[0][0] <= self._bound:
                break
            rank_a, rank_b, donor_rank = self._random.integers(len(costs), size=3)
            child = self.mutate(
                self.crossover(
                    packings_by_cost[costs[min(rank_a, rank_b)]],
                    packings_by_cost[costs[donor_rank]],
                )
            )
            packings_by_cost[self.cost(child)] = child
            if len(packings_by_cost) > population_size:
                del packings_by_cost[max(packings_by_cost)]
        return [packings_by_cost[cost] for cost in sorted(packings_by_cost)]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove the receiver bins that held their items, and best-fit displaced items.

        Donor bins are sampled by how much fuller they are than the receiver bins containing the same items.
        """
        gains = np.bincount(
            donor, self._loads(donor)[donor] - self._loads(receiver)[receiver]
        )
        is_injected = self._draw(gains, self._reach(len(gains)))[donor]
        has_duplicates = np.bincount(receiver, is_injected) > 0
        child = np.where(
            is_injected,
            donor + len(has_duplicates),
            np.where(has_duplicates[receiver], -1, receiver),
        )
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack a sample of underfilled bins, along with some other bins to widen the choice of items."""
        slack = self._capacity - self._loads(packing)
        max_bins = self._reach(len(slack))
        is_selected = self._draw(slack**2, max_bins) | self._draw(
            np.bincount(packing) - 1, max_bins
        )
        items = np.flatnonzero(is_selected[packing])
        mutant = packing.copy()
        mutant[items] = len(slack) + self._tight_bins(items)
        return min(self._renumber(mutant), packing, key=self.cost)

    def best_fit(
        self, partial_packing: np.ndarray, noise_sigma: float = 0.0
    ) -> np.ndarray:
        """Place each unassigned item (marked -1) in the fullest bin it fits in.

        Items are placed in descending size order, randomly perturbed according to ``noise_sigma``.
        """
        is_assigned = partial_packing >= 0
        items = np.flatnonzero(partial_packing < 0)
        free_space = self._capacity - np.bincount(
            partial_packing[is_assigned], self._sizes[is_assigned]
        ).astype(np.int64)
        bin_ids = np.flatnonzero((free_space > 0) & (free_space < self._capacity))
        open_bins = sorted(zip(free_space[bin_ids].tolist(), bin_ids.tolist()))
        noise = self._random.lognormal(0, noise_sigma, len(items))
        items = items[np.argsort(-self._sizes[items] * noise, kind="stable")]
        assignments = []
        for new_bin_id, size in enumerate(self._sizes[items].tolist(), len(free_space)):
            index = bisect_left(open_bins, (size, 0))
            remaining, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self._capacity, new_bin_id)
            )
            assignments.append(bin_id)
            if remaining > size:
                insort(open_bins, (remaining - size, bin_id))
        packing = partial_packing.copy()
        packing[items] = assignments
        return self._renumber(packing)

    def _tight_bins(self, items: np.ndarray) -> np.ndarray:
        """Pack items into new bins, opening each with the largest remaining item and filling it by bounded search."""
        order = np.argsort(self._sizes[items], kind="stable")
        sizes = self._sizes[items][order].tolist()
        order = order.tolist()
        assignments = np.empty(len(items), np.int64)
        random_values = self._random.random(len(items)).tolist()
        bin_id = 0
        while sizes:
            free_space = self._capacity
            selected = (len(sizes) - 1,)
            while selected:
                for index in selected:
                    free_space -= sizes.pop(index)
                    assignments[order.pop(index)] = bin_id
                selected = _find_best_fill(sizes, free_space, random_values.pop())
            bin_id += 1
        return assignments

    def _reach(self, num_bins: int) -> int:
        """Sample the maximum number of bins a step may change.

        Large steps help early in the search and small ones late, so all scales are sampled.
        """
        return _MIN_SEARCH_RANGE - 1 + int(num_bins ** self._random.random())

    def _draw(self, weights: np.ndarray, most: int) -> np.ndarray:
        """Return a mask for a weighted random sample of up to ``most`` indices with positive weight."""
        keys = weights / self._random.exponential(size=len(weights))
        sample_size = min(self._random.integers(1, most + 1), len(keys))
        return (keys >= np.partition(keys, -sample_size)[-sample_size]) & (weights > 0)

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._sizes).astype(np.int64)

    @staticmethod
    def _renumber(packing: np.ndarray) -> np.ndarray:
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def _find_best_fill(
    sizes: list[int], free_space: int, random_value: float
) -> tuple[int, ...]:
    """Return the indices, in descending order, of the one or two items found to fill ``free_space`` best.

    ``sizes`` must be sorted in ascending order.
    """
    num_fitting = bisect_left(sizes, free_space + 1)
    if not num_fitting:
        return ()
    best_indices = (num_fitting - 1,)
    best_fill = sizes[num_fitting - 1]
    # Small items are the most useful later, so start with pairs of roughly equal size and search outwards.
    start = (
        bisect_left(sizes, free_space // 2 + 1)
        - 1
        - int(random_value * random_value * 4)
    )
    for low in range(start, max(start - _MAX_PAIR_ATTEMPTS, -1), -1):
        if best_fill == free_space:
            break
        high = bisect_left(sizes, free_space - sizes[low] + 1) - 1
        if high > low and sizes[low] + sizes[high] > best_fill:
            best_indices = (high, low)
            best_fill = sizes[low] + sizes[high]
    return best_indices
