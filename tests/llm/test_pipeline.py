"""Tests that validate each pipeline stage's output against its input."""

import re
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import random_text, with_clashing_columns
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_personal_data import find_reference_spans
from wardledger.llm.queries import read_corpus_table
from wardledger.llm.tokens import read_tokenizer
from wardledger.session import create_local_dataframe, materialize_to_parquet


def test_each_stage_transforms_sample_and_edge_case_rows(spark, data_dirs):
    data_dir = data_dirs["sample"]
    docs = read_corpus_table(spark, data_dir)
    edge_case_rows = [
        (None, "No id.", None, None, None),
        (-1, None, None, None, None),
        (-2, "", "en", "src1", 0),
    ]
    edge_case_rows += [(-3, random_text(80_000, 1), None, None, None)]
    docs = with_clashing_columns(
        docs.union(docs.filter("doc_id < 9")).union(
            create_local_dataframe(spark, edge_case_rows, docs.schema)
        )
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize_to_parquet(stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    _, filtered, deduplicated, redacted, mixed = (
        collect_rows(output, "doc_id", "text") for output in outputs[:-1]
    )

    labels = collect_rows(read_corpus_table(spark, data_dir, "labels"))
    filtered_texts = {doc_id: text for doc_id, text in filtered if doc_id is not None}
    assert (
        np.mean(
            [
                (doc_id in filtered_texts) == (quality == 1 and toxic == 0)
                for doc_id, quality, toxic in labels
            ]
        )
        >= 0.95
    )

    assert sorted(deduplicated) == sorted(
        (row[0], filtered_texts[row[0]])
        for row in brute_force_groups(filtered_texts.items())
        if row[3]
    )

    assert len(redacted) == len(deduplicated) and any(
        find_reference_spans(text) for _, text in deduplicated
    )
    for doc_id, text in redacted:
        assert not find_reference_spans(text) and (
            text == filtered_texts[doc_id]
            or re.search("[0-9@]", filtered_texts[doc_id])
        )

    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len((text or "").split()) for _, text in rows) for rows in (redacted, mixed)
    )
    assert abs(words_after / words_before - 1.5) < 0.1

    tokenizer = Tokenizer.from_str(read_tokenizer())
    chunk_counts = Counter(collect_rows(outputs[-1], "doc_id", "start", "ids"))
    packed = {}
    for (doc_id, _, ids), count in sorted(chunk_counts.items()):
        packed.setdefault((doc_id, count), []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )
    unpacked = {
        (doc_id, tokenizer.decode(ids[:-1])): count
        for (doc_id, count), ids in packed.items()
    }
    assert unpacked == Counter(mixed)


def test_pipeline_handles_empty_corpus(spark, data_dirs, tmp_path):
    for table_name in ("documents", "labels"):
        read_corpus_table(spark, data_dirs["small"], table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in sequences.columns and sequences.count() == 0
