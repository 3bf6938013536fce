"""Minimizer-based selection of the few suffixes that must be sorted to find all repeated windows in a text.

A *window* is a substring of ``window_bytes`` bytes. Its *anchor* is the position, among its first ``choices``, where
the substring with the lowest hash starts (a minimizer; Roberts et al., 2004). It depends only on the window's bytes, so
equal windows have the same anchor hash at the same offset. Consecutive windows mostly share an anchor and form a *run*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardledger.llm.batches import flatten_to_bytes, mark_run_starts
from wardledger.llm.suffix_sort import SortedSuffixes, sort_suffixes

# Long texts are hashed in chunks of this many windows.
_CHUNK_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of windows: each run's anchor hash, anchor position, and byte range from ``start`` to ``end``."""

    key: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray


class AnchorSelector:
    """Splits texts into runs. Fewer ``choices`` give denser anchors whose hashes cover more bytes."""

    def __init__(self, window_size: int, choices: int, seed: int):
        self.window, self.choices = window_size, choices
        base = int(np.random.default_rng(seed).integers(2**63)) | 1
        size = _CHUNK_SIZE + window_size
        self._powers = np.cumprod(np.full(size, base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(size + 1, pow(base, -1, 2**64), np.uint64)
        )[1:]
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_mask = np.uint64((1 << size.bit_length()) - 1)

    def runs(self, text: bytes) -> Iterator[AnchorRuns]:
        """Yield the text's anchor runs, chunk by chunk. Every window belongs to exactly one run."""
        return self._symbol_runs(np.frombuffer(text, np.uint8))

    def _symbol_runs(self, data: np.ndarray) -> Iterator[AnchorRuns]:
        for offset in range(0, len(data) - self.window + 1, _CHUNK_SIZE):
            hashes = self._substring_hashes(
                data[offset : offset + _CHUNK_SIZE + self.window - 1]
            )
            minimizers = _sliding_minimum(
                hashes & ~self._position_mask | self._positions[: len(hashes)],
                self.choices,
            )
            starts = np.flatnonzero(mark_run_starts(minimizers))
            anchors = (minimizers[starts] & self._position_mask).view(np.int64)
            ends = np.append(starts[1:], len(minimizers)) + self.window - 1
            yield AnchorRuns(
                hashes[anchors].view(np.int64),
                anchors + offset,
                starts + offset,
                ends + offset,
            )

    def _substring_hashes(self, data: np.ndarray) -> np.ndarray:
        width = self.window - self.choices + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return (prefix_sums[width:] - prefix_sums[:-width]) * self._inverse_powers[
            : len(data) - width + 1
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def deduplicate_consecutive_runs(
    runs: AnchorRuns, text: bytes
) -> tuple[AnchorRuns, np.ndarray]:
    """Return the first of each group of consecutive identical runs, and where its last duplicate ends (0 if none).

    Periodic text produces one run per period. These are all duplicates, and one is enough for other texts to match.
    """
    candidates = np.flatnonzero(runs.key[1:] == runs.key[:-1]).tolist()
    if not candidates:
        return runs, np.zeros_like(runs.end)
    start = runs.start.tolist()
    end = runs.end.tolist()
    duplicates = [
        run + 1
        for run in candidates
        if text[start[run] : end[run]] == text[start[run + 1] : end[run + 1]]
    ]
    first_idx = np.delete(np.arange(len(start)), duplicates)
    last_idx = np.append(first_idx[1:], len(start)) - 1
    return AnchorRuns(*(column[first_idx] for column in runs)), np.where(
        last_idx > first_idx, runs.end[last_idx], 0
    )


class RunCoverage(NamedTuple):
    """The byte range ``start`` to ``end`` covered by the selected windows of each run; ``end`` is 0 if it has none."""

    start: np.ndarray
    end: np.ndarray


def match_windows(
    texts: pa.Array,
    anchors: np.ndarray,
    buckets: np.ndarray,
    window_bytes: int,
    step: int = 1,
) -> tuple[RunCoverage, RunCoverage]:
    """Return the byte ranges covered by repeated windows and by first occurrences. Runs must be sorted by bucket.

    Sorts both the suffixes at the anchors and the reversed prefixes before them. Two windows with ``prefix_len`` bytes
    before their anchors are equal if they share that many bytes backward and the remaining bytes forward.
    Windows start every ``step`` bytes, relative to the anchor.
    """
    data, offsets = flatten_to_bytes(texts)
    positions = offsets[:-1] + anchors
    suffix_lengths = offsets[1:] - positions
    forward = sort_suffixes(data, positions, suffix_lengths, buckets)
    backward = sort_suffixes(data[::-1].copy(), len(data) - positions, anchors, buckets)

    repeated, first_seen = (
        RunCoverage(*np.zeros((2, len(anchors)), np.int64)) for _ in range(2)
    )
    for prefix_len in range(0, int(anchors.max()) + 1, step):
        rows = np.flatnonzero(
            (prefix_len <= anchors) & (window_bytes - prefix_len <= suffix_lengths)
        )
        classes = (
            _assign_prefix_classes(forward, window_bytes - prefix_len)[rows] << 32
            | _assign_prefix_classes(backward, prefix_len)[rows]
        )
        _, first_idx, inverse, counts = np.unique(
            classes, return_index=True, return_inverse=True, return_counts=True
        )
        for coverage, selected in (
            (repeated, rows[counts[inverse] > 1]),
            (first_seen, rows[first_idx]),
        ):
            coverage.start[selected] = anchors[selected] - prefix_len
            coverage.end[selected] = np.maximum(
                coverage.end[selected], coverage.start[selected] + window_bytes
            )
    return repeated, first_seen


def _assign_prefix_classes(suffixes: SortedSuffixes, prefix_len: int) -> np.ndarray:
    """Assign class ids so that two suffixes share an id if and only if their first ``prefix_len`` bytes match."""
    classes = np.empty(len(suffixes.order), np.int64)
    classes[suffixes.order] = np.cumsum(suffixes.common < prefix_len)
    return classes
