"""Tests that packed sequences round-trip to the exact token IDs produced by the tokenizer."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import create_documents_df, random_text
from wardledger.llm.packing import (
    tokenize_and_chunk,
    assign_sequence_ids,
    write_buckets,
)
from wardledger.llm.queries import packing_manifest, read_corpus_table
from wardledger.llm.tokens import TextEncoder, read_tokenizer

FRAGMENTS = [
    *"as1.'!é中😀 \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u3000",
    " ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{request.param}")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_manifest_covers_each_token_once_in_power_of_two_chunks(
    spark, data_dirs, ids_of
):
    chunks_by_doc = defaultdict(list)
    manifest = packing_manifest(spark, data_dirs["small"]).orderBy("start").collect()
    for chunk in manifest:
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc_id, text in collect_rows(
        read_corpus_table(spark, data_dirs["small"]), "doc_id", "text"
    ):
        ids, start = np.array(ids_of(text), "<u4"), 0
        for chunk in chunks_by_doc[doc_id]:
            length = min(1024, 1 << (len(ids) - start).bit_length() - 1)
            assert (chunk.start, chunk.length, chunk.doc_tokens, chunk.offset) == (
                start,
                length,
                len(ids),
                0,
            )
            assert chunk.ids_crc32 == zlib.crc32(ids[start : start + length].tobytes())
            start += length
        assert start == len(ids)
    assert sorted(chunk.sequence_id for chunk in manifest) == list(range(len(manifest)))


def test_edge_case_and_duplicate_rows_round_trip_through_buckets(
    spark, tmp_path, ids_of
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, random_text(60_000, 1)),
        (4, "twice " * 9),
        (4, "twice " * 9),
    ]
    write_buckets(
        assign_sequence_ids(tokenize_and_chunk(create_documents_df(spark, rows))),
        str(tmp_path / "buckets"),
    )
    stored_chunks = spark.read.parquet(str(tmp_path / "buckets")).collect()
    actual = Counter(
        (chunk.doc_id, chunk.start + i, token)
        for chunk in stored_chunks
        for i, token in enumerate(np.frombuffer(chunk.ids, "<u4").tolist())
    )
    assert actual == Counter(
        (doc_id, i, token)
        for doc_id, text in rows
        for i, token in enumerate(ids_of(text))
    )
    assert len({chunk.sequence_id for chunk in stored_chunks}) == len(stored_chunks)


def test_batches_have_uniform_sequence_length_and_are_independent_of_partitioning(
    spark,
):
    rows = [(i, random_text(i, i)) for i in range(80)]
    sequences = assign_sequence_ids(
        tokenize_and_chunk(create_documents_df(spark, rows), max_length=64),
        batch_tokens=128,
    ).toPandas()
    batches = sequences.groupby("batch_id")["length"].agg(["min", "max", "sum"])
    assert (
        batches.index.tolist() == list(range(len(batches)))
        and (batches["min"] == batches["max"]).all()
    )
    assert (
        batches["sum"][batches.duplicated("min", keep="last")] == 128
    ).all() and batches["sum"].max() == 128

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    rerun_df = assign_sequence_ids(
        tokenize_and_chunk(
            create_documents_df(other_session, rows[::-1]), max_length=64
        ),
        batch_tokens=128,
    )
    assert_rows_equal(rerun_df, sequences.itertuples(index=False))


def test_texts_are_tokenized_only_once(spark, data_dirs):
    sequences = assign_sequence_ids(
        tokenize_and_chunk(read_corpus_table(spark, data_dirs["small"]))
    )
    sequences.collect()
    assert (
        get_physical_plan(sequences, "simple")
        .partition("== Initial Plan ==")[0]
        .count("MapInArrow")
        == 1
    )


def test_empty_input_returns_no_sequences_and_max_length_must_be_power_of_two(spark):
    assert (
        assign_sequence_ids(tokenize_and_chunk(create_documents_df(spark, []))).count()
        == 0
    )
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(create_documents_df(spark, []), max_length=1000)
