"""Test SimHash fingerprints against a reference weighted vote and blocked search against an all-pairs comparison."""

import random

from pyspark.sql.functions import col, concat_ws, octet_length, xxhash64

from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    random_text,
    uses_python_udf,
    random_words,
)
from wardledger.llm.simhash import (
    fingerprint_documents,
    find_similar_documents,
    find_similar_fingerprints,
)
from wardledger.session import create_local_dataframe


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints() -> list[int]:
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(250)
    ]
    return [
        to_signed_int64(bits)
        for bits in [
            *cluster,
            *(rng.getrandbits(64) for _ in range(100)),
            0,
            2**63,
            2**64 - 1,
        ]
    ]


def test_fingerprint_bits_match_weighted_majority_vote(spark):
    words = [*random_words(60, 1), "x" * 40, "é", "é", "é"]
    bigrams_df = create_local_dataframe(
        spark, zip(words, [*words[1:], None], strict=True), "one STRING, other STRING"
    )
    votes = collect_rows(
        bigrams_df.select(
            xxhash64("one", "other"), octet_length(concat_ws("", "one", "other"))
        )
    )
    majority_bits = (
        sum(min(size, 24) * (1 if hashed >> bit & 1 else -1) for hashed, size in votes)
        > 0
        for bit in range(64)
    )
    expected = to_signed_int64(
        sum(is_set << bit for bit, is_set in enumerate(majority_bits))
    )
    assert_rows_equal(
        fingerprint_documents(
            create_documents_df(spark, [(1, "\n".join(words).upper())])
        ),
        [(1, expected)],
    )


def test_fingerprint_edge_cases_and_hamming_distance_after_edits(spark):
    text = random_text(100_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, text),
        (4, text),
        (5, text),
        (None, "a"),
        (8, "word"),
    ]
    rows += [
        (6, replace_random_words(text, 300, 3)),
        (7, random_text(500, 4)),
        (9, text[:1000] + random_text(100_000, 5)),
    ]
    result_df = fingerprint_documents(create_documents_df(spark, rows))
    actual = collect_rows(result_df)
    hashes = dict(actual)
    assert len(actual) == 9 and hashes[1] == hashes[2] == hashes[3] == 0 != hashes[8]
    assert (
        hashes[4] == hashes[5] and reference_hamming_distance(hashes[4], hashes[6]) <= 8
    )
    assert (
        min(
            reference_hamming_distance(hashes[4], hashes[7]),
            reference_hamming_distance(hashes[4], hashes[9]),
        )
        >= 18
    )
    assert not uses_python_udf(get_physical_plan(result_df))


def test_splitting_skewed_buckets_finds_all_neighbours(spark):
    values = set(make_clustered_fingerprints())
    expected = [
        (
            value,
            sorted(
                other
                for other in values
                if 0 < reference_hamming_distance(value, other) <= 3
            ),
        )
        for value in values
    ]
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in [*values, None]], "fingerprint LONG"
    )
    assert_rows_equal(
        find_similar_fingerprints(fingerprints_df, bucket_size=40),
        [row for row in expected if row[1]],
    )


def test_similar_documents_count_duplicates_without_expanding_pairs(spark):
    values = make_clustered_fingerprints()
    rows = list(enumerate(values + values[:1] * 200))
    neighbours = {
        doc_id: [
            other_id
            for other_id, bits in rows
            if reference_hamming_distance(value, bits) <= 3
        ]
        for doc_id, value in rows
    }
    docs_df = create_documents_df(
        spark, [*rows, rows[0], (None, 5), (9999, None)], "doc_id LONG, bits LONG"
    )
    result_df = find_similar_documents(docs_df.withColumn("fingerprint", col("bits")))
    assert_rows_equal(
        result_df,
        [(doc_id, len(ids) - 1, min(ids)) for doc_id, ids in neighbours.items()],
    )
    assert not uses_python_udf(get_physical_plan(result_df))


def test_empty_table_has_no_fingerprints(spark):
    assert (
        find_similar_documents(
            fingerprint_documents(create_documents_df(spark, []))
        ).count()
        == 0
    )
