"""Test suffix sorting against Python's sort and repeat removal against a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    random_text,
    random_words,
)
from wardledger.llm.queries import read_corpus_table, repeated_passage_report
from wardledger.llm.repeats import remove_repeats
from wardledger.llm.suffix_sort import MODULUS, HashedSuffixes, sort_suffixes


def brute_force_remove_repeats(rows, window: int) -> list[tuple]:
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    counts = Counter(
        text[pos : pos + window]
        for text in texts.values()
        for pos in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts.items():
        mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                mask[pos : pos + window] = b"\x01" * window
        cleaned = bytes(
            byte
            for byte, is_repeated in zip(text, mask, strict=True)
            if not is_repeated
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"\x01+", mask)],
                cleaned,
            )
        )
    return results


def brute_force_find_repeats(rows, window_bytes: int, window_words: int) -> list[tuple]:
    passages = {}
    for doc_id, text in rows:
        words = list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        windows = (
            words[pos : pos + window_words]
            for pos in range(len(words) - window_words + 1)
        )
        passages[doc_id] = [
            (b" ".join(word[0] for word in ngram), ngram[0].start(), ngram[-1].end())
            for ngram in windows
        ]
    counts = Counter(
        passage for windows in passages.values() for passage, _, _ in windows
    )
    results = []
    for doc_id, size, spans, cleaned in brute_force_remove_repeats(rows, window_bytes):
        mask = bytearray(size)
        for start, end in spans + [
            (start, end)
            for passage, start, end in passages[doc_id]
            if counts[passage] > 1
        ]:
            mask[start:end] = b"\x01" * (end - start)
        results.append(
            (
                doc_id,
                size,
                spans,
                cleaned,
                [match.span() for match in re.finditer(b"\x01+", mask)],
            )
        )
    return results


def assert_sorted_like_python(text: bytes, modulus: int) -> None:
    starts = np.arange(len(text))
    midpoint = len(text) // 2
    order, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        len(text) - starts,
        starts >= midpoint,
        modulus,
    )
    assert order.tolist() == sorted(
        range(len(text)), key=lambda start: (start >= midpoint, text[start:])
    )
    for rank in set(range(1, len(text))) - {midpoint}:
        assert lcp[rank] == len(
            commonprefix([text[order[rank - 1] :], text[order[rank] :]])
        )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(b"\x00a\xff"), max_size=80).map(bytes))
def test_suffixes_are_sorted_within_their_buckets(text):
    assert_sorted_like_python(text, MODULUS)


def test_byte_comparison_detects_hash_collisions(monkeypatch):
    results = []
    verify = HashedSuffixes.holds_on_bytes

    def verify_spy(*args):
        results.append(verify(*args))
        return results[-1]

    monkeypatch.setattr(HashedSuffixes, "holds_on_bytes", verify_spy)
    for seed in range(20):
        assert_sorted_like_python(
            bytes(random.Random(seed).choices(b"ab", k=40)), modulus=251
        )
    assert not all(results)


def test_sample_report_matches_brute_force(spark, data_dirs):
    rows = collect_rows(read_corpus_table(spark, data_dirs["small"]), "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
            sum(b - a for a, b in repeats),
        )
        for doc_id, size, spans, cleaned, repeats in brute_force_find_repeats(
            rows, 400, 51
        )
    ]
    assert_rows_equal(repeated_passage_report(spark, data_dirs["small"]), expected)


def test_handles_edge_cases_periodic_text_and_window_boundaries(spark):
    exact = random_text(99, 1)[:400]
    short = random_text(99, 2)[:399]
    long_text = random_text(25_000, 3)
    texts = [
        None,
        "",
        "short",
        "short",
        f"1{exact}2",
        f"3{exact}4",
        f"1{short}2",
        f"3{short}4",
        "a" * 400,
        "b" * 401,
    ]
    texts += [
        exact[:200],
        exact[200:],
        "é" * 300 + "è",
        "xyz " * 20_000,
        long_text + long_text[32_500:33_300],
    ]
    rows = list(enumerate(texts))
    result_df = remove_repeats(
        create_documents_df(spark, [*rows, rows[6], (None, texts[7])])
    )
    assert sorted(collect_rows(result_df)) == brute_force_remove_repeats(rows, 400)


@pytest.mark.parametrize("window", [12, 60])
def test_splitting_skewed_buckets_finds_all_repeats(spark, window):
    passage = random_text(25, 4)
    rng = random.Random(5)
    texts = [
        f"{random_text(4, i % 50)} {replace_random_words(passage, i % 2, i % 70)} {random_text(4, i % 45)}"
        for i in range(150)
    ]
    texts += [
        "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 150))) for _ in range(60)
    ]
    rows = list(enumerate(texts))
    result_df = remove_repeats(
        create_documents_df(spark, rows), window_bytes=window, bucket_suffixes=8
    )
    assert sorted(collect_rows(result_df)) == brute_force_remove_repeats(rows, window)


def test_empty_table_has_no_repeats(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0


def test_empty_table_has_no_passages(spark):
    assert (
        collect_rows(remove_repeats(create_documents_df(spark, []), window_words=51))
        == []
    )


def test_reports_passage_over_50_words_below_removal_threshold(spark, tmp_path):
    over_limit = random_text(51, 6)
    at_limit = random_text(50, 7)
    texts = [
        f"1 {over_limit} 2",
        f"3 {over_limit} 4",
        f"5 {at_limit} 6",
        f"7 {at_limit} 8",
        random_text(200, 8),
    ]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = repeated_passage_report(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated"
    )
    assert_rows_equal(
        report_df,
        [
            (0, 0, len(over_limit)),
            (1, 0, len(over_limit)),
            (2, 0, 0),
            (3, 0, 0),
            (4, 0, 0),
        ],
    )


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_finds_passages_despite_whitespace_differences_and_removed_duplicates(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("wardledger.llm.repeats._BROADCAST_IDS", broadcast_ids)
    # The unusual characters and whitespace are synthetic test data.
    quoted = random_text(55, 9)
    words = [*random_words(50, 10), "é\u00a0𝒳\x1c"]
    long_text = random_text(34_000, 11)
    duplicate = f"{random_text(150, 12)} {quoted} {random_text(150, 13)}"
    texts = [
        None,
        "",
        " \n",
        duplicate,
        duplicate,
        f"1 {quoted}",
        " ".join(words),
        "\t\r\n\v\f".join(words) + " ",
    ]
    texts += [
        "a " * 51,
        "b " * 52,
        "x y " * 5_000,
        f"{long_text} {' '.join(long_text.split()[32_760:32_815])}",
    ]
    rows = list(enumerate(texts))
    result_df = remove_repeats(create_documents_df(spark, rows), window_words=51)
    assert sorted(collect_rows(result_df)) == brute_force_find_repeats(rows, 400, 51)


def test_splitting_skewed_word_buckets_finds_all_passages(spark):
    passage = random_text(25, 4)
    rng = random.Random(5)
    texts = [
        f"{random_text(4, i % 50)} {replace_random_words(passage, i % 3, i % 70)} {random_text(4, i % 45)}"
        for i in range(150)
    ]
    texts += [
        " ".join(rng.choices("ab", [4, 1], k=rng.randint(0, 80))) for _ in range(60)
    ]
    rows = list(enumerate(texts))
    result_df = remove_repeats(
        create_documents_df(spark, rows),
        window_bytes=160,
        bucket_suffixes=8,
        window_words=9,
    )
    assert sorted(collect_rows(result_df)) == brute_force_find_repeats(rows, 160, 9)
