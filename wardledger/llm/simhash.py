"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with permuted block tables (Manku et al., 2007).

Implemented entirely with native Spark expressions.
"""

import operator
import random
from functools import reduce
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    inline_outer,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from wardledger.llm.frames import (
    WORD_PATTERN,
    deduplicate_by_id,
    get_texts_by_id,
    sanitized_text,
)
from wardledger.operators.groups import with_group_totals
from wardledger.session import materialize_to_parquet

FINGERPRINT_BITS = 64

# Longer terms are rarer and more informative, so terms are weighted by byte length up to this cap.
_MAX_TERM_WEIGHT = 24
_LANE_BITS = FINGERPRINT_BITS // 2


def simhash(df: DataFrame, shingle_size: int = 2) -> DataFrame:
    """Replace ``text`` with its 64-bit ``fingerprint``, returning one row per combination of the other columns.

    A term is ``shingle_size`` consecutive lowercased words, or fewer at the end of the text. Each occurrence casts a
    length-weighted vote on every bit of its hash, and a bit is set if it gets a strict majority of the weight. Ties
    leave the bit unset, so text that is null or has no words gets fingerprint 0.
    """
    words = regexp_extract_all(F.lower(sanitized_text()), lit(WORD_PATTERN), 0)
    shifted_words = (
        F.slice("words", shift + 1, size("words")).alias(f"word_{shift}")
        for shift in range(shingle_size)
    )
    term_cols = [f"word_{shift}" for shift in range(shingle_size)]
    term_length = sum(coalesce(octet_length(word), lit(0)) for word in term_cols)
    weighted_hashes = (
        df.select(
            struct(*df.drop("text", "fingerprint")).alias("row"), words.alias("words")
        )
        .select("row", inline_outer(arrays_zip(*shifted_words)))
        .select(
            "row",
            xxhash64(*term_cols).alias("hash"),
            least(term_length, lit(_MAX_TERM_WEIGHT)).alias("weight"),
        )
    )

    # Pack the weights for two bits into the lower and upper halves of one sum, which halves the work per term.
    lane_mask = lit(1 << _LANE_BITS | 1)
    lanes = (
        F.sum(shiftright("hash", bit).bitwiseAND(lane_mask) * col("weight"))
        for bit in range(_LANE_BITS)
    )
    weight_sums = weighted_hashes.groupBy("row").agg(
        F.sum("weight").alias("total"), array(*lanes).alias("lanes")
    )

    def get_majority_bits(lane: Column, bit: Column) -> Column:
        lower = lane.bitwiseAND(2**_LANE_BITS - 1)
        upper = shiftright(lane, _LANE_BITS)
        lower_bit, upper_bit = (
            (2 * bit_weight > col("total")).cast("long")
            for bit_weight in (lower, upper)
        )
        return call_function(
            "shiftleft", shiftleft(upper_bit, _LANE_BITS).bitwiseOR(lower_bit), bit
        )

    fingerprint = aggregate(
        transform("lanes", get_majority_bits),
        lit(0).cast("long"),
        lambda acc, x: acc.bitwiseOR(x),
    )
    return weight_sums.select("row.*", fingerprint.alias("fingerprint"))


def fingerprint_documents(docs: DataFrame, shingle_size: int = 2) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each document, dropping null ids and deduplicating by id."""
    return simhash(get_texts_by_id(docs), shingle_size)


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    num_blocks: int = 6,
    bucket_size: int = 256,
) -> DataFrame:
    """Return each distinct ``fingerprint`` that has neighbours within ``radius`` bits, listing them all in ``near``.

    When split into ``num_blocks`` blocks, two neighbours differ in at most ``radius`` blocks. Each combination of
    matching blocks keys one hash table; masking out the other blocks is equivalent to permuting them to the end.
    Buckets larger than ``bucket_size`` are split again on the same principle, which bounds their size without losing
    any neighbours.
    """
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS or bucket_size < 2:
        raise ValueError(
            f"There must be more blocks than the radius, at most {FINGERPRINT_BITS}, and room for 2 in a bucket."
        )
    key_masks = [
        reduce(operator.or_, key)
        for key in combinations(_build_block_masks(num_blocks, 0), num_blocks - radius)
    ]
    entries = (
        fingerprints.select("fingerprint")
        .dropna()
        .distinct()
        .withColumn("mask", lit(0).cast("long"))
    )
    entries = _explode_hash_tables(entries, key_masks)

    buckets = []
    for depth in count(1):
        # Materialize so that Spark can split the join on a skewed bucket.
        bucket_counts = materialize_to_parquet(
            entries.groupBy("bucket").count().filter("count > 1")
        )
        with_counts = entries.join(bucket_counts, "bucket")
        is_oversized = col("count") > bucket_size
        buckets.append(
            with_counts.filter(~is_oversized)
            .groupBy("bucket")
            .agg(collect_list("fingerprint").alias("members"))
        )
        if bucket_counts.filter(is_oversized).isEmpty():
            break
        entries = materialize_to_parquet(
            _explode_hash_tables(
                with_counts.filter(is_oversized), _build_block_masks(radius + 1, depth)
            ).distinct()
        )

    def with_neighbours(fingerprint: Column) -> Column:
        neighbours = F.filter(
            "members",
            lambda other: hamming_distance(fingerprint, other).between(1, radius),
        )
        return struct(fingerprint.alias("fingerprint"), neighbours.alias("near"))

    return (
        reduce(DataFrame.union, buckets)
        .select(
            inline(
                F.filter(
                    transform("members", with_neighbours),
                    lambda member: size(member["near"]) > 0,
                )
            )
        )
        .groupBy("fingerprint")
        .agg(sort_array(array_distinct(flatten(collect_list("near")))).alias("near"))
    )


def find_similar_documents(
    fingerprints: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Return each ``doc_id`` with ``n_near``, the number of other documents within the radius, and ``first_near_id``,
    the smallest id among the document and its neighbours. Identical fingerprints are counted without being expanded
    into pairs. Rows with a null id or fingerprint are dropped.
    """
    documents = deduplicate_by_id(
        fingerprints.select("doc_id", "fingerprint").dropna(), content="fingerprint"
    )
    fingerprint_counts = documents.groupBy("fingerprint").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("first_id")
    )
    neighbour_counts = (
        find_similar_fingerprints(documents, radius, num_blocks)
        .join(fingerprint_counts, "fingerprint")
        .select(explode("near").alias("fingerprint"), "count", "first_id")
    )
    self_counts = documents.selectExpr(
        "fingerprint", "1L AS count", "doc_id AS first_id", "doc_id"
    )
    totals = with_group_totals(
        self_counts.unionByName(neighbour_counts, allowMissingColumns=True),
        ["fingerprint"],
        "first_id",
        within_radius=(F.sum, "count"),
        first_near_id=(F.min, "first_id"),
    )
    return totals.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "within_radius - 1 AS n_near", "first_near_id"
    )


def _build_block_masks(num_blocks: int, seed: int) -> list[int]:
    """Randomly partition the bit positions into blocks and return a signed 64-bit mask for each block."""
    bit_masks = [1 << bit for bit in range(FINGERPRINT_BITS - 1)] + [
        -(1 << FINGERPRINT_BITS - 1)
    ]
    random.Random(seed).shuffle(bit_masks)
    return [sum(bit_masks[block::num_blocks]) for block in range(num_blocks)]


def _explode_hash_tables(entries: DataFrame, key_masks: list[int]) -> DataFrame:
    """Explode each entry into one row per hash table, keyed by the bits in its current mask or the table's mask."""
    table_mask = explode(array(*(lit(mask).cast("long") for mask in key_masks)))
    return (
        entries.select("fingerprint", "mask", table_mask.alias("further"))
        .select("fingerprint", col("mask").bitwiseOR(col("further")).alias("mask"))
        .withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
    )
