"""Hashed text features for words, stems, word shapes and repetition.

All features are binary. A relative frequency, such as the fraction of uppercase words, produces one feature for each
threshold in ``_FREQUENCY_THRESHOLDS`` that it reaches, so features are comparable across texts of any length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardledger.llm.batches import (
    TokenizedTexts,
    chain_hashes,
    flatten_to_bytes,
    hash_texts,
    sorted_distinct,
    split_words,
)

FEATURE_HASH_BITS = 40

_FREQUENCY_THRESHOLDS = (0.05, 0.15, 0.3, 0.45, 0.6, 0.75, 0.9)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LENGTH_CLASSES = (2, 4, 7, 12, 24)
# Word prefixes approximate stems, so that the model generalizes across forms of the same word.
_STEM_LENGTHS = (4, 5, 7)

_WORD, _STEM, _SHAPE, _LENGTH, _REPEATED, _SIZE = map(np.uint64, range(1, 7))


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features of each full text as arrays of text indices and feature hashes, sorted by both."""
    words = split_words(texts)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    packed_features = [
        _pack(text_indices, hashes)
        for text_indices, hashes in _generate_features(words, word_counts)
    ]
    return _unpack(sorted_distinct(np.concatenate(packed_features)))


def _generate_features(
    words: TokenizedTexts, word_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vocabulary = words.vocabulary
    text_indices = words.owners
    normalized = pc.utf8_lower(pc.ascii_trim(vocabulary, _PUNCTUATION))
    word_hashes = chain_hashes([hash_texts(normalized), _WORD])[words.codes]
    yield text_indices, word_hashes
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        yield text_indices, chain_hashes([hash_texts(stems.dictionary), _STEM])[
            stems.indices.to_numpy()
        ][words.codes]

    length_classes = np.searchsorted(
        _LENGTH_CLASSES, pc.utf8_length(vocabulary).to_numpy(), side="right"
    )
    for family, classes in (
        (_SHAPE, _encode_word_shapes(vocabulary)),
        (_LENGTH, length_classes),
    ):
        packed, counts = np.unique(
            _pack(text_indices, classes[words.codes]), return_counts=True
        )
        rows, class_ids = _unpack(packed)
        yield from _generate_threshold_features(
            rows,
            chain_hashes([class_ids.view(np.uint64), family]),
            counts / word_counts[rows],
        )

    all_rows = np.arange(len(word_counts))
    for n in (1, 3):
        ngram_hashes = chain_hashes(np.roll(word_hashes, -shift) for shift in range(n))
        valid_starts = np.flatnonzero(
            text_indices[: max(0, len(text_indices) - n + 1)] == text_indices[n - 1 :]
        )
        distinct_counts = np.bincount(
            _unpack(
                sorted_distinct(
                    _pack(text_indices[valid_starts], ngram_hashes[valid_starts])
                )
            )[0],
            minlength=len(word_counts),
        )
        repeat_ratios = (
            np.maximum(word_counts - n + 1, 0) - distinct_counts
        ) / np.maximum(word_counts, 1)
        yield from _generate_threshold_features(
            all_rows,
            chain_hashes([np.full(len(word_counts), n, np.uint64), _REPEATED]),
            repeat_ratios,
        )

    yield all_rows, chain_hashes([np.frexp(word_counts)[1].astype(np.uint64), _SIZE])


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's casing and trailing punctuation mark, if any, as an integer."""
    data, offsets = flatten_to_bytes(vocabulary)
    last_bytes = data[offsets[1:] - 1]
    shapes = np.where(
        np.isin(last_bytes, list(_PUNCTUATION.encode())), last_bytes, 0
    ).astype(np.int64)
    for case_predicate in (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title):
        shapes = 2 * shapes + case_predicate(vocabulary).to_numpy(zero_copy_only=False)
    return shapes


def _generate_threshold_features(
    text_indices: np.ndarray, hashes: np.ndarray, frequencies: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for i, threshold in enumerate(_FREQUENCY_THRESHOLDS):
        yield text_indices[frequencies >= threshold], chain_hashes(
            [hashes[frequencies >= threshold], np.uint64(i)]
        )


def _pack(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return text_indices << FEATURE_HASH_BITS | hashes.view(np.int64) & (
        2**FEATURE_HASH_BITS - 1
    )


def _unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> FEATURE_HASH_BITS, packed & (2**FEATURE_HASH_BITS - 1)
