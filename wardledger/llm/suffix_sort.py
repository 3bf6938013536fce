"""Suffix sorting by merge sort, using polynomial hashes for comparisons.

Precomputed prefix hashes allow substring equality checks in constant time. A binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. Hashes can collide, so the result is verified
against the raw bytes and the sort is retried with another base if it is wrong. Each merge step is vectorized.
"""

from typing import NamedTuple

import numpy as np

from wardledger.llm.batches import mark_run_starts

# A prime below 2**31, so that the product of two residues fits in a 64-bit integer.
MODULUS = 2**31 - 1

_MAX_BASES = 64


class SortedSuffixes(NamedTuple):
    """Sorted suffix indices (``order``) and each one's LCP length with its predecessor in the bucket (``common``)."""

    order: np.ndarray
    common: np.ndarray


class HashedSuffixes:
    """Suffixes ``data[start : start + length]`` that can be compared in logarithmic time."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ):
        self.data = data
        self.starts = starts
        self.lengths = lengths
        self.modulus = modulus
        powers = np.ones(1, np.int64)
        while len(powers) <= len(data):
            next_powers = (
                powers[: len(data) + 1 - len(powers)]
                * pow(base, len(powers), modulus)
                % modulus
            )
            powers = np.concatenate([powers, next_powers])
        self._shifts = powers[starts]
        self._prefixes = np.zeros(len(data) + 1, np.int64)
        np.cumsum(data * powers[:-1], out=self._prefixes[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, based on their hashes."""
        limit = np.minimum(self.lengths[left], self.lengths[right])
        left_start = self.starts[left]
        right_start = self.starts[right]
        left_prefix = self._prefixes[left_start]
        right_prefix = self._prefixes[right_start]
        left_shift = self._shifts[left]
        right_shift = self._shifts[right]
        lcp = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            left_hash = (
                self._prefixes[left_start + candidate] - left_prefix
            ) % self.modulus
            right_hash = (
                self._prefixes[right_start + candidate] - right_prefix
            ) % self.modulus
            hashes_match = (
                left_hash * right_shift - right_hash * left_shift
            ) % self.modulus == 0
            lcp = np.where(hashes_match, candidate, lcp)
        return lcp

    def byte_at(self, suffixes: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return each suffix's byte at ``offset``, or -1 if the offset is past its end."""
        values = self.data.take(self.starts[suffixes] + offset, mode="clip").astype(
            np.int16
        )
        return np.where(offset < self.lengths[suffixes], values, -1)

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return negative, zero or positive where the left suffix is less than, equal to or greater than the right."""
        lcp = self.common_extension(left, right)
        return self.byte_at(left, lcp) - self.byte_at(right, lcp)

    def holds_on_bytes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> bool:
        """Check against the raw bytes that every pair shares exactly ``lcp`` leading bytes and that left <= right."""
        left_next = self.byte_at(left, lcp)
        right_next = self.byte_at(right, lcp)
        if not np.all((left_next < right_next) | (left_next < 0)):
            return False
        text = self.data.tobytes()
        pairs = zip(
            self.starts[left].tolist(),
            self.starts[right].tolist(),
            lcp.tolist(),
            strict=True,
        )
        return all(text[i : i + size] == text[j : j + size] for i, j, size in pairs)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    modulus: int = MODULUS,
) -> SortedSuffixes:
    """Sort the suffixes within each run of equal ``buckets``. The sort is stable, and exact despite hash collisions."""
    is_bucket_start = mark_run_starts(buckets)
    non_start_indices = np.flatnonzero(~is_bucket_start)
    for base in np.random.default_rng(0).integers(2, modulus - 1, _MAX_BASES).tolist():
        suffixes = HashedSuffixes(data, starts, lengths, base, modulus)
        order = _merge_sort(suffixes, np.flatnonzero(is_bucket_start))
        previous = order[non_start_indices - 1]
        current = order[non_start_indices]
        lcp = np.zeros(len(order), np.int64)
        lcp[non_start_indices] = suffixes.common_extension(previous, current)
        if suffixes.holds_on_bytes(previous, current, lcp[non_start_indices]):
            return SortedSuffixes(order, lcp)
    raise ValueError(
        f"Hashes modulo {modulus} collide for every base; a larger prime is needed."
    )


def _merge_sort(suffixes: HashedSuffixes, bucket_starts: np.ndarray) -> np.ndarray:
    """Merge sort each bucket bottom-up, inserting each right-run suffix into the left run by binary search."""
    positions = np.arange(len(suffixes.starts))
    bucket_sizes = np.diff(bucket_starts, append=len(positions))
    index_in_bucket = positions - np.repeat(bucket_starts, bucket_sizes)
    order, width = positions.copy(), 1
    while width < bucket_sizes.max(initial=0):
        right = np.flatnonzero(index_in_bucket & width)
        high = right - index_in_bucket[right] % width
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sorts_after = suffixes.compare(order[middle], order[right[active]]) <= 0
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        # Each left-run suffix gets an odd sort key, and the suffixes inserted before it share the even key below.
        sort_keys = 2 * positions + 1
        sort_keys[right] = 2 * low
        order = order[np.argsort(sort_keys, kind="stable")]
        width = 2 * width
    return order
