"""Helpers for processing Arrow batches within a task, in small slices to keep memory usage bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, each with a text index (``owners``) and vocabulary index (``codes``)."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, limit_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totaling at most ``limit_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + limit_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    df: DataFrame, map_fn: Callable[[pa.Array], Sequence[pa.Array]], output_ddl: str
) -> DataFrame:
    """Replace the non-null ``text`` column with the ``output_ddl`` columns that ``map_fn`` computes per text array."""
    limit_batch_bytes(df.sparkSession)
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    column_names = schema.names

    def map_batches(batches):
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                passthrough_columns = batch[row_slice].drop_columns("text").columns
                yield pa.record_batch(
                    [*passthrough_columns, *map_fn(batch["text"][row_slice])],
                    column_names,
                )

    return df.mapInArrow(map_batches, schema)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches. Group sizes must be bounded."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, ..., start + size - 1`` of all ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize the texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(tokens).to_numpy()
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    return TokenizedTexts(
        text_indices[is_word], encoded.indices.to_numpy(), encoded.dictionary
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chain_hashes(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine arrays of 64-bit values element-wise into hashes that depend on the order of the arrays."""
    combined = np.uint64(0)
    for values in arrays:
        combined = (combined + values) * np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(32)
    return combined
