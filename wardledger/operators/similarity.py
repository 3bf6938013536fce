"""Exact edit-distance join that uses blocking to avoid a cross join.

If a string is split into k + 1 segments, k edits must leave one segment intact and near its original position,
so only strings that share such a segment can match (Li, Deng, Wang and Feng, "Pass-Join", 2011). Provider names
share long segments such as "minor injuries unit", which skews block sizes. Within a block, two matching strings
still match after the shared segment is removed, so oversized blocks are repeatedly split on the remaining text
until none are left. No candidate is dropped.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, levenshtein, lit, xxhash64

from wardledger.operators.groups import with_group_totals
from wardledger.session import materialize_to_parquet

# A block is compared pairwise, without further splitting, if it needs at most this many comparisons per string.
COMPARISONS_PER_TEXT = 100


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    text_column: str,
    max_edits: int,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return distinct ``keys``, ``left_text`` and ``right_text`` rows with ``edit_distance`` up to ``max_edits``."""

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(
            *keys, col(text_column).alias("text"), lit(is_left).alias("is_left")
        )

    texts = tag_side(left, True).unionByName(tag_side(right, False)).dropna().distinct()
    pending = texts.withColumns({"block": xxhash64(*keys), "rest": col("text")})
    needs_split = expr(
        f"CAST(lefts AS DOUBLE) * rights > {comparisons_per_text} * (lefts + rights) AND left_rest > {max_edits}"
    )
    final_blocks = []
    while not final_blocks or not pending.isEmpty():
        blocks = materialize_to_parquet(
            _filter_shared_blocks(_block_by_segment(pending, max_edits))
        )
        final_blocks.append(blocks.filter(~needs_split))
        pending = blocks.filter(needs_split).drop("lefts", "rights", "left_rest")

    blocks = reduce(DataFrame.unionByName, final_blocks)
    left_texts = blocks.filter("is_left").select(
        "block", *keys, col("text").alias("left_text")
    )
    right_texts = blocks.filter("NOT is_left").select(
        "block", *keys, col("text").alias("right_text")
    )
    distance = levenshtein("left_text", "right_text", max_edits).alias("edit_distance")
    candidates = left_texts.join(right_texts, ["block", *keys]).select(
        *keys, "left_text", "right_text", distance
    )
    return candidates.filter("edit_distance >= 0").distinct()


def _block_by_segment(texts: DataFrame, max_edits: int) -> DataFrame:
    """Assign each string to one block per segment and remove that segment from its ``rest`` column.

    Left strings are split evenly. Right strings are probed at every possible offset of an intact segment: segment
    ``i`` is shifted by at most ``i`` preceding edits, and the remaining edits change the length of the suffix.
    """
    num_segments = max_edits + 1
    left_splits = [(segment, 0, 0) for segment in range(num_segments)]
    right_splits = [
        (segment, shift, shift + suffix_delta)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        for suffix_delta in range(segment - max_edits, max_edits - segment + 1)
    ]
    left_array, right_array = (
        f"array({', '.join(map(str, splits))})"
        for splits in (left_splits, right_splits)
    )
    segments = (
        texts.selectExpr(
            "*",
            f"inline(IF(is_left, {left_array}, {right_array})) AS (piece, shift, growth)",
        )
        .selectExpr("*", "length(rest) - growth AS whole")
        .selectExpr(
            "*",
            f"CAST(piece * whole DIV {num_segments} + shift + 1 AS INT) AS start",
            f"CAST((piece + 1) * whole DIV {num_segments} - piece * whole DIV {num_segments} AS INT) AS width",
        )
        .filter("whole >= 0 AND start >= 1 AND start + width <= length(rest) + 1")
    )
    block_columns = {
        "block": expr("xxhash64(block, whole, piece, substring(rest, start, width))"),
        "rest": expr("concat(left(rest, start - 1), substring(rest, start + width))"),
    }
    return segments.withColumns(block_columns).select(texts.columns)


def _filter_shared_blocks(texts: DataFrame) -> DataFrame:
    """Keep blocks that contain strings from both sides, and add the row count of each side."""
    with_counts = with_group_totals(
        texts,
        ["block"],
        spread_by="text",
        lefts=(F.sum, expr("CAST(is_left AS INT)")),
        rights=(F.sum, expr("CAST(NOT is_left AS INT)")),
        left_rest=(F.max, expr("IF(is_left, length(rest), NULL)")),
    )
    return with_counts.filter("lefts > 0 AND rights > 0").distinct()
