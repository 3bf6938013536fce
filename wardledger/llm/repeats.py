"""Exact substring deduplication using a sparse suffix array that is sorted per bucket.

Only suffixes that start at anchors are sorted (see ``anchors``), with the anchor hash as the bucket key. Spark counts
bucket sizes, drops singleton buckets, and shuffles the remaining bytes to the sorting tasks (see ``suffix_sort``).

A skewed bucket, such as one for a licence text, is salted across many tasks. Each task marks its local duplicates and
forwards one copy of every distinct window to the next pass. Each pass repeats the search with anchor hashes that cover
more of the window and are therefore more selective, until no bucket is oversized.

A repeated passage of many short words can fall below the byte threshold for removal. Running the same search over word
windows detects these passages (see ``word_windows``).
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wardledger.llm.anchors import (
    AnchorSelector,
    RunCoverage,
    match_windows,
    deduplicate_consecutive_runs,
)
from wardledger.llm.batches import limit_batch_bytes, slice_by_bytes, rebatch_by_group
from wardledger.llm.frames import get_texts_by_id
from wardledger.llm.word_windows import WordAnchorSelector, match_word_windows
from wardledger.session import broadcast_if_small, materialize_to_parquet

WINDOW_BYTES = 400
WINDOW_WORDS = 51
BUCKET_SUFFIXES = 2048

_MAX_PASSES = 32
# Maximum number of ids to broadcast for the semi join that keeps texts without a shared anchor out of the shuffle.
_BROADCAST_IDS = 1 << 20
_RUN_SCHEMA = "doc_id LONG, offset LONG, key LONG, anchor LONG, start LONG, end LONG, echo_end LONG"
_MATCH_SCHEMA = "doc_id LONG, start LONG, end LONG, passed_on BINARY"


class _WindowConfig(NamedTuple):
    """Search settings: the window ``size`` in bytes or words, the anchor selector and the match function."""

    size: int
    picker: type[AnchorSelector]
    match: Callable[
        [pa.Array, np.ndarray, np.ndarray, int], tuple[RunCoverage, RunCoverage]
    ]


def remove_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    window_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window_bytes`` bytes that occurs more than once.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``spans`` (the sorted, maximal removed ranges, as byte
    offsets ``start`` and ``end``) and ``kept``, the remaining bytes. ``kept`` is binary because a span boundary may
    fall inside a UTF-8 character.

    All occurrences are removed, including those that overlap or share a document. Matches never cross document
    boundaries. Null text is treated as empty, rows with a null id are dropped, and rows are deduplicated by id.
    ``bucket_suffixes`` controls task size and does not affect the result.

    If ``window_words`` is set, a second search adds ``repeats``: the maximal byte ranges that are either removed or
    covered by a repeated passage of that many words, ignoring spacing. This search does not remove any more bytes.
    """
    if window_bytes < 1 or bucket_suffixes < 8:
        raise ValueError(
            "A window needs at least 1 byte, and a bucket at least 8 suffixes."
        )
    if window_words is not None and window_words < 1:
        raise ValueError("A passage needs at least 1 word.")
    limit_batch_bytes(docs.sparkSession)
    texts = get_texts_by_id(docs).withColumn("text", col("text").cast("binary"))
    byte_config = _WindowConfig(window_bytes, AnchorSelector, match_windows)
    spans = broadcast_if_small(
        _merge_spans(_find_repeated_spans(texts, byte_config, bucket_suffixes))
    )
    extra_cols = []
    if window_words is not None:
        spans = broadcast_if_small(
            _with_repeated_passages(texts, spans, window_words, bucket_suffixes)
        )
        extra_cols = [coalesce("repeats", array()).alias("repeats")]

    @arrow_udf("binary")
    def remove_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, text.to_pylist(), spans.to_pylist()), pa.binary()
        )

    with_spans = texts.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    n_bytes = octet_length("text").cast("long")
    return with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        remove_spans_udf("text", "spans").alias("kept"),
        *extra_cols,
    )


def _with_repeated_passages(
    texts: DataFrame, removed_spans: DataFrame, window_words: int, bucket_suffixes: int
) -> DataFrame:
    """Return each document's removed ``spans`` and ``repeats``, their union with its repeated word windows."""
    word_config = _WindowConfig(window_words, WordAnchorSelector, match_word_windows)
    passage_spans = _find_repeated_spans(
        texts, word_config, bucket_suffixes, known=removed_spans
    )
    repeats = _merge_spans(
        passage_spans.union(removed_spans.select("doc_id", inline("spans")))
    )
    return repeats.withColumnRenamed("spans", "repeats").join(
        removed_spans, "doc_id", "left"
    )


def _find_repeated_spans(
    texts: DataFrame,
    config: _WindowConfig,
    bucket_suffixes: int,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return unmerged spans that cover exactly the repeated windows. Windows inside ``known`` spans may be omitted."""
    segments = texts.withColumn("offset", lit(0).cast("long"))
    spans = None
    for pass_index in range(_MAX_PASSES):
        choices = max(1, 2 * config.size // 3 >> 2 * pass_index)
        runs = materialize_to_parquet(
            segments.mapInArrow(
                partial(_split_into_runs, config, choices, pass_index), _RUN_SCHEMA
            )
        )
        shared_runs = _bucket_shared_runs(
            segments, runs, _find_shared_keys(runs, known), bucket_suffixes
        )
        suffixes = shared_runs.repartition("bucket").sortWithinPartitions("bucket")
        matches = materialize_to_parquet(
            suffixes.mapInArrow(partial(_match_buckets, config), _MATCH_SCHEMA)
        )

        periodic_spans = runs.filter("echo_end > 0").selectExpr(
            "doc_id", "offset + start", "offset + echo_end"
        )
        new_spans = (
            matches.filter("passed_on IS NULL").drop("passed_on").union(periodic_spans)
        )
        spans = new_spans if spans is None else spans.union(new_spans)
        segments = matches.filter("passed_on IS NOT NULL").selectExpr(
            "doc_id", "passed_on AS text", "start AS offset"
        )
        if segments.isEmpty():
            return spans
    raise RuntimeError(
        f"Buckets are still crowded after {_MAX_PASSES} passes; raise bucket_suffixes."
    )


def _split_into_runs(
    config: _WindowConfig, choices: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    selector = config.picker(config.size, choices, seed)
    for segments in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        run_chunks = []
        for row, text in enumerate(segments["text"].to_pylist()):
            for runs in selector.runs(text):
                runs, periodic_ends = deduplicate_consecutive_runs(runs, text)
                run_chunks.append(
                    (np.full(len(periodic_ends), row), *runs, periodic_ends)
                )
        if run_chunks:
            rows, *columns = map(np.concatenate, zip(*run_chunks, strict=True))
            yield pa.record_batch(
                [
                    segments["doc_id"].take(rows),
                    segments["offset"].take(rows),
                    *columns,
                ],
                ["doc_id", "offset", "key", "anchor", "start", "end", "echo_end"],
            )


def _find_shared_keys(runs: DataFrame, known: DataFrame | None) -> DataFrame:
    """Return anchor hashes with a ``count`` above one, excluding those whose runs all lie inside ``known`` spans."""
    if known is None:
        return runs.groupBy("key").count().filter("count > 1")
    is_covered = expr(
        "exists(spans, span -> span.start <= offset + start AND offset + end <= span.end) IS TRUE"
    )
    runs_by_key = runs.join(known, "doc_id", "left").groupBy("key")
    return runs_by_key.agg(
        count("*").alias("count"), every(is_covered).alias("inside")
    ).filter("count > 1 AND NOT inside")


def _bucket_shared_runs(
    segments: DataFrame, runs: DataFrame, shared_keys: DataFrame, bucket_suffixes: int
) -> DataFrame:
    """Return the runs matching ``shared_keys``, with their bytes and a ``bucket`` salted to bound its size."""
    # Materialize so that Spark can split the join on a skewed key.
    shared_keys = materialize_to_parquet(
        shared_keys.select("key", ceil(col("count") / bucket_suffixes).alias("parts"))
    )
    runs_by_segment = materialize_to_parquet(
        runs.join(shared_keys, "key")
        .groupBy("doc_id", "offset")
        .agg(
            collect_list(struct("key", "parts", "anchor", "start", "end")).alias("runs")
        )
    )
    if runs_by_segment.count() <= _BROADCAST_IDS:
        segments = segments.join(
            broadcast(runs_by_segment.select("doc_id")), "doc_id", "semi"
        )
    salt = pmod(xxhash64("doc_id", "offset", "start"), col("parts"))
    return (
        segments.join(runs_by_segment.hint("shuffle_hash"), ["doc_id", "offset"])
        .select("doc_id", "offset", "text", inline("runs"))
        .select(
            xxhash64("key", salt).alias("bucket"),
            (col("parts") > 1).alias("is_scattered"),
            "doc_id",
            (col("offset") + col("start")).alias("offset"),
            (col("anchor") - col("start")).alias("anchor"),
            expr("substring(text, start + 1, end - start) AS text"),
        )
    )


def _match_buckets(
    config: _WindowConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in each bucket and, for salted buckets, the bytes to forward to the next pass."""
    for runs in rebatch_by_group(batches, "bucket"):
        offsets = runs["offset"].to_numpy()
        repeated, first_seen = config.match(
            runs["text"],
            runs["anchor"].to_numpy(),
            runs["bucket"].to_numpy(),
            config.size,
        )
        repeated_rows = np.flatnonzero(repeated.end)
        forwarded_rows = np.flatnonzero(
            pc.and_(runs["is_scattered"], first_seen.end > 0)
        )
        segments = [
            runs["text"][row].as_py()[first_seen.start[row] : first_seen.end[row]]
            for row in forwarded_rows
        ]
        for rows, coverage, payloads in (
            (repeated_rows, repeated, [None] * len(repeated_rows)),
            (forwarded_rows, first_seen, segments),
        ):
            yield pa.record_batch(
                {
                    "doc_id": runs["doc_id"].take(rows),
                    "start": offsets[rows] + coverage.start[rows],
                    "end": offsets[rows] + coverage.end[rows],
                    "passed_on": pa.array(payloads, pa.binary()),
                }
            )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent and overlapping spans, returning one row per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span_no", count_if("opens").over(doc_window))
        .groupBy("doc_id", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))
