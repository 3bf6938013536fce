"""Bounded knapsack selection of document counts per length to match a size budget."""

import numpy as np


def select_within_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    exact_budget: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return how many of the ``counts[i]`` documents of length ``lengths[i]`` to select.

    ``lengths`` must be positive and ascending. All but ``exact_budget`` is allocated proportionally across lengths,
    which preserves the source's length distribution and keeps the dynamic programming table small. The remaining
    budget is solved exactly as a bounded knapsack problem.
    """
    selected = _allocate_proportionally(lengths, counts, max(0, budget - exact_budget))
    return selected + nearest_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), rng
    )


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts per length whose total length is closest to the budget, preferring the lower total on ties.

    Reachable totals are stored in an integer bitset. Each count is split into bundles of 1, 2, 4 and so on (binary
    splitting), which can form any smaller count. Bundles are tried in random order to avoid bias towards any length.
    """
    bundles = [
        (index, size)
        for index, count in enumerate(counts.tolist())
        for size in _bundle_sizes(count)
    ]
    rng.shuffle(bundles)
    # A total of twice the budget or more is no closer than the empty selection.
    limit = max(1, 2 * budget)
    reachable, range_mask = 1, (1 << limit) - 1
    backpointers = np.zeros(limit, np.int32)
    for bundle_index, (index, size) in enumerate(bundles):
        if reachable >> budget & 1:
            break
        if (weight := int(lengths[index]) * size) < limit and (
            new_bits := reachable << weight & range_mask & ~reachable
        ):
            backpointers[_find_set_bits(new_bits)] = bundle_index
            reachable |= new_bits

    totals = _find_set_bits(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, size = bundles[backpointers[total]]
        selected[index] += size
        total -= lengths[index] * size
    return selected


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate up to ``budget`` proportionally, longest first, carrying any unused share over to the next length."""
    selected = np.zeros_like(counts)
    total = int(lengths @ counts)
    cumulative_size = allocated_size = 0
    for index in reversed(range(len(lengths))):
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_size += length * count
        selected[index] = min(
            count, (cumulative_size * budget // total - allocated_size) // length
        )
        allocated_size += length * int(selected[index])
    return selected


def _bundle_sizes(count: int) -> list[int]:
    powers_of_two = [1 << power for power in range((count + 1).bit_length() - 1)]
    return [size for size in (*powers_of_two, count - sum(powers_of_two)) if size]


def _find_set_bits(bits: int) -> np.ndarray:
    packed = np.frombuffer(
        bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
