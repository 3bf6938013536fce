"""Encode texts as token ids within a Spark task."""

import os
import string
from array import array
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wardledger.llm.batches import flatten_to_bytes, hash_texts, sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A task clears its cache once the fragments, their token ids and the lookup index exceed this size.
MAX_CACHE_BYTES = 40 << 20

_ENCODE_BATCH_SIZE = 256

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to the byte-level vocabulary in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class TextEncoder:
    """Tokenizer wrapper that caches token ids per distinct word. Returns the same ids, without adding special tokens.

    Word-level caching requires a plain byte-level tokenizer, whose tokens never cross certain boundaries. Any other
    tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str, remembered_bytes: int = MAX_CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the BPE word cache: it is not freed with the model, so a reused worker would leak one per task.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._splits_at_words = _is_plain_byte_level(self._tokenizer)
        self._remembered_bytes = remembered_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._splits_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = fragments.dictionary_encode()
        slots = self._slots_of(encoded.dictionary)[encoded.indices.to_numpy()]
        token_ids = self._ids.as_lists().take(slots)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        # Use flat arrays, because a dict of Python strings takes several times the memory of the token ids it stores.
        self._fragments, self._ids = _RaggedBuffer(np.uint8), _RaggedBuffer(np.uint32)
        self._sorted_hashes, self._slots = np.zeros(0, np.uint32), np.zeros(0, np.int32)

    def _slots_of(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache slot for each of the distinct ``fragments``, encoding and caching any misses."""
        cache_buffers = self._fragments, self._ids, self._sorted_hashes, self._slots
        if sum(buffer.nbytes for buffer in cache_buffers) > self._remembered_bytes:
            self._forget()
        hashes = hash_texts(fragments).astype(np.uint32)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._sorted_hashes, hashes[order])
        slots = np.zeros(len(fragments), np.int32)
        is_miss = np.ones(len(fragments), bool)
        if len(self._slots):
            # Hashes can collide, so verify each candidate slot by comparing bytes.
            slots[order] = self._slots.take(positions, mode="clip")
            is_miss = pc.not_equal(
                self._fragments.as_texts().take(slots), fragments
            ).to_numpy(zero_copy_only=False)

        misses = order[is_miss[order]]
        positions = positions[is_miss[order]]
        slots[misses] = np.arange(len(misses)) + len(self._slots)
        self._sorted_hashes = np.insert(self._sorted_hashes, positions, hashes[misses])
        self._slots = np.insert(self._slots, positions, slots[misses])
        for start in range(0, len(misses), _ENCODE_BATCH_SIZE):
            self._remember(fragments.take(misses[start : start + _ENCODE_BATCH_SIZE]))
        return slots

    def _remember(self, fragments: pa.Array) -> None:
        texts = fragments.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        self._fragments.extend(*flatten_to_bytes(fragments))
        self._ids.extend(
            np.fromiter(chain.from_iterable(encoded), np.uint32),
            sizes_to_offsets([*map(len, encoded)]),
        )


class _RaggedBuffer:
    """A ragged numeric array in one contiguous buffer that grows in place. It cannot grow while an Arrow view exists."""

    def __init__(self, dtype: type):
        self._values = array(np.dtype(dtype).char)
        self._offsets = array("q", [0])

    @property
    def nbytes(self) -> int:
        return sum(
            len(buffer) * buffer.itemsize for buffer in (self._values, self._offsets)
        )

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets.frombytes((len(self._values) + offsets[1:]).tobytes())
        self._values.frombytes(values.tobytes())

    def as_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(
            np.asarray(self._offsets), np.asarray(self._values)
        )

    def as_texts(self) -> pa.Array:
        buffers = map(pa.py_buffer, (self._offsets, self._values))
        return pa.LargeStringArray.from_buffers(len(self._offsets) - 1, *buffers)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or _has_inner_word_boundary(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _has_inner_word_boundary(text: str) -> bool:
    return _find_word_boundaries(np.frombuffer(f"{text}a".encode(), np.uint8))[1:].any()


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where text can be split without changing its byte-level tokenization.

    Boundaries fall before a word's leading space, and between an ASCII letter or digit and the whitespace or sentence
    punctuation that follows it.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _bytes_isin(data[:-1], _ALPHANUMERIC) & _bytes_isin(
        data[1:], b"\t\n\r .,;:!?*#%&$)"
    )
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & ~_bytes_isin(
        data[1:], _WHITESPACE_LEAD_BYTES
    )
    return is_boundary


def _bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )
