"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    random_text,
    random_words,
)
from wardledger.llm.minhash import TensoredMinHash
from wardledger.llm.near_duplicates import find_near_duplicate_groups
from wardledger.llm.queries import near_duplicate_report, read_corpus_table


def get_shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def brute_force_groups(rows) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged_group = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def test_sample_corpus_groups_match_brute_force(spark, data_dirs):
    rows = collect_rows(read_corpus_table(spark, data_dirs["sample"]), "doc_id", "text")
    assert_rows_equal(
        near_duplicate_report(spark, data_dirs["sample"]), brute_force_groups(rows)
    )


def test_small_blocks_match_brute_force_on_skewed_groups_chains_and_boilerplate(spark):
    original = random_text(120, 1)
    boilerplate = random_text(60, 2)
    chain = random_words(400, 3)
    texts = [replace_random_words(original, 1 + seed % 5, seed) for seed in range(200)]
    texts += [original] * 100
    texts += [
        f"{boilerplate} {random_text(2 + seed % 25, 100 + seed)}" for seed in range(120)
    ]
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 320, 8)]
    rows = list(
        zip(
            np.random.default_rng(0).permutation(len(texts)).tolist(),
            texts,
            strict=True,
        )
    )
    assert_rows_equal(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), block_shingles=5000
        ),
        brute_force_groups(rows),
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = random_text(150_000, 4)
    rows = [
        *enumerate(
            [
                None,
                None,
                "",
                " \t\n",
                "One two",
                "one\x0bTWO ",
                "two one",
                "É a",
                "é a",
                "a\u00a0b",
                "a b",
            ]
        ),
        (20, "a b c d e f g h"),
        (21, "a b c d e f g"),
        (22, "p q r s t u v"),
        (23, "p q r s t u"),
        (-(2**63), long_text),
        (2**63 - 1, replace_random_words(long_text, 500, 5)),
    ]
    expected = brute_force_groups(rows)
    assert {
        (21, 3, 20, False),
        (23, 2, 23, True),
        (5, 1, 4, False),
        (1, 0, 1, True),
    } <= set(expected)
    duplicate_or_null_id_rows = [(4, "One two"), (20, "a"), (None, "one two")]
    assert_rows_equal(
        find_near_duplicate_groups(
            create_documents_df(spark, rows + duplicate_or_null_id_rows)
        ),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    groups = find_near_duplicate_groups(create_documents_df(spark, []))
    assert (groups.columns, groups.count()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        0,
    )


@pytest.mark.parametrize("shared", [30, 60, 86])
def test_lsh_collision_rate_matches_theoretical_probability(shared):
    minhash, num_pairs = TensoredMinHash(), 600
    word_lists = [random_words(204, seed) for seed in range(num_pairs)]
    texts = [
        " ".join(words[start : start + 104])
        for words in word_lists
        for start in (0, 100 - shared)
    ]
    half_keys = (
        minhash.sketch(pa.array(texts))[1]
        .flatten()
        .to_numpy()
        .reshape(num_pairs, 2, 2, -1)
    )
    collisions = (half_keys[:, 0] == half_keys[:, 1]).any(axis=2).all(axis=1)
    assert collisions.mean() == pytest.approx(
        1 - minhash.miss_probability(shared / (200 - shared)), abs=0.05
    )
    assert minhash.miss_probability(0.75) < 1e-4
