"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks of the maximum sequence length, and the remainder by the binary digits of its length:
1,337 tokens become 1,024 + 256 + 32 + 16 + 8 + 1. Each chunk is its own sequence, and sequences of equal length form
a bucket from which batches are drawn. As a result, sequences never cross document boundaries or need padding.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from wardledger.llm.batches import limit_batch_bytes, sizes_to_offsets, slice_by_bytes
from wardledger.llm.frames import sanitized_text
from wardledger.llm.tokens import TextEncoder, read_tokenizer
from wardledger.operators.groups import get_shuffle_partitions

MAX_LENGTH = 1024
BATCH_TOKENS = 65_536

_CELL_KEY_COLUMNS = ["length", "cell"]
_EXTRA_CELL_BITS = 3
# Bounds memory use: encoding allocates arrays many times the text's size, on top of the tokenizer and its word cache.
_SLICE_BYTES = 1 << 20


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = MAX_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into chunks with power-of-two lengths.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens``, and ``ids`` as little-endian 32-bit
    integers. ``eos_token_id`` is appended to every document, so a null or empty text yields one chunk of length 1.
    Rows with null ids and duplicate rows are all processed; a data mix relies on duplicates to upsample a document.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    limit_batch_bytes(docs_df.sparkSession)
    tokenizer_json = read_tokenizer(tokenizer_path)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )
        # The Python worker outlives the task, so release freed buffers for the rest of the executor to use.
        pa.default_memory_pool().release_unused()

    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches,
        "doc_id LONG, start LONG, length LONG, doc_tokens LONG, ids BINARY",
    )


def assign_sequence_ids(
    chunks_df: DataFrame, batch_tokens: int = BATCH_TOKENS, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` (always 0) and ``batch_id``, replacing any columns of those names.

    Both ids are contiguous from 0, longest bucket first, in a seeded order that does not depend on the cluster.
    A batch holds ``batch_tokens`` tokens from one bucket; only a bucket's last batch may be partial. Duplicate chunks
    get consecutive ids. The chunks are computed and shuffled once, because the cell counts reuse the same shuffle.
    """
    sort_hash = xxhash64(lit(seed), "doc_id", "start")
    # A cell is a hash range. Each bucket has several per shuffle partition, so the largest bucket does not cause skew.
    cell = shiftright(
        sort_hash,
        64 - get_shuffle_partitions(chunks_df).bit_length() - _EXTRA_CELL_BITS,
    )
    chunk = struct(*chunks_df.drop("sequence_id", "offset", "batch_id"))
    hashed_df = chunks_df.select(
        chunk.alias("piece"), "length", sort_hash.alias("draw"), cell.alias("cell")
    )
    ranked_df = hashed_df.withColumn(
        "place",
        row_number().over(
            Window.partitionBy(*_CELL_KEY_COLUMNS).orderBy("draw", "piece")
        ),
    )

    cell_counts_df = ranked_df.groupBy(*_CELL_KEY_COLUMNS).agg(
        F.max("place").cast("long").alias("count")
    )
    batch_size = expr(f"greatest({int(batch_tokens)} div length, 1)")
    offset_in_bucket = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - col("count")
    batches_started = ceil((col("in_bucket") + col("count")) / batch_size) - ceil(
        col("in_bucket") / batch_size
    )
    longer_buckets_window = Window.orderBy(desc("length")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    cell_offsets_df = cell_counts_df.withColumn("in_bucket", offset_in_bucket).select(
        *_CELL_KEY_COLUMNS,
        "in_bucket",
        coalesce(F.sum("count").over(longer_buckets_window), lit(0)).alias(
            "first_sequence"
        ),
        coalesce(F.sum(batches_started).over(longer_buckets_window), lit(0)).alias(
            "first_batch"
        ),
        batch_size.alias("per_batch"),
    )
    return ranked_df.join(cell_offsets_df, _CELL_KEY_COLUMNS, "left").selectExpr(
        "piece.*",
        "first_sequence + in_bucket + place - 1 AS sequence_id",
        "0L AS offset",
        "first_batch + (in_bucket + place - 1) div per_batch AS batch_id",
    )


def write_buckets(sequences_df: DataFrame, path: str) -> None:
    """Write sequences to a new Parquet table partitioned by ``length``, with each file sorted by ``sequence_id``."""
    sequences_df.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_lengths[:, None] // bucket_lengths
    chunk_counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
    chunk_lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), chunk_counts.ravel()
    )
    token_offsets = sizes_to_offsets(chunk_lengths)
    packed_ids = token_ids.astype("<u4")
    byte_offsets = pa.array(token_offsets * packed_ids.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": token_offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_indices],
            "length": chunk_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(chunk_lengths),
                [None, byte_offsets, pa.py_buffer(packed_ids)],
            ),
        }
    )
