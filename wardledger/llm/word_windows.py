"""Anchor selection and matching for word-level windows, ignoring differences in whitespace.

Works like ``anchors``, with words instead of bytes as the unit. All input and output positions are still byte offsets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardledger.llm.anchors import (
    AnchorSelector,
    RunCoverage,
    AnchorRuns,
    match_windows,
)
from wardledger.llm.batches import flatten_to_bytes, split_words

_WORD_BYTE_LOOKUP = bytes(not bytes([value]).isspace() for value in range(256))


class WordAnchorSelector(AnchorSelector):
    """Splits texts into runs aligned to word boundaries. ``window`` and ``choices`` are measured in words."""

    def runs(self, text: bytes) -> Iterator[AnchorRuns]:
        starts, ends = _find_word_bounds(text)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.split()), np.uint64, len(starts)
        )
        for runs in self._symbol_runs(hashes):
            yield AnchorRuns(
                runs.key, starts[runs.anchor], starts[runs.start], ends[runs.end - 1]
            )


def match_word_windows(
    texts: pa.Array, anchors: np.ndarray, buckets: np.ndarray, window_words: int
) -> tuple[RunCoverage, RunCoverage]:
    """Run ``match_windows`` on dictionary-encoded words, so hash collisions cannot cause false matches."""
    padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    data, offsets = flatten_to_bytes(padded_texts)
    starts, ends = _find_word_bounds(data.tobytes())
    word_offsets = np.searchsorted(starts, offsets)
    word_anchors = np.searchsorted(starts, offsets[:-1] + anchors) - word_offsets[:-1]

    codes = split_words(padded_texts).codes
    width = codes.itemsize
    encoded_texts = pa.array(
        [run.tobytes() for run in np.split(codes, word_offsets[1:-1])], pa.binary()
    )

    def to_byte_offsets(coverage: RunCoverage) -> RunCoverage:
        rows = np.flatnonzero(coverage.end)
        coverage.start[rows] = (
            starts[word_offsets[rows] + coverage.start[rows] // width] - offsets[rows]
        )
        coverage.end[rows] = (
            ends[word_offsets[rows] + coverage.end[rows] // width - 1] - offsets[rows]
        )
        return coverage

    repeated, first_seen = match_windows(
        encoded_texts, word_anchors * width, buckets, window_words * width, width
    )
    return to_byte_offsets(repeated), to_byte_offsets(first_seen)


def _find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer((b" " + text + b" ").translate(_WORD_BYTE_LOOKUP), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]
