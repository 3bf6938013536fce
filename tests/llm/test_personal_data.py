"""Tests for PII detection against reference regexes and held-out sentences. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import create_documents_df, uses_python_udf
from wardledger.llm.boosting import (
    fit_boosted_trees,
    margin_expression,
    predict_margins,
)
from wardledger.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    detect_pii_spans,
    redact_personal_data,
)
from wardledger.llm.personal_examples import generate_synthetic_examples
from wardledger.llm.queries import (
    personal_data_report,
    read_corpus_table,
    fit_default_span_model,
)
from wardledger.session import create_local_dataframe


def parse_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(parse_digits(text)[::-1])
    )
    return 13 <= len(parse_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(parse_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_default_span_model(spark)


def test_sample_report_includes_rule_based_spans_and_does_not_flag_clean_documents(
    spark, data_dirs
):
    report = personal_data_report(spark, data_dirs["sample"])
    texts = dict(
        collect_rows(read_corpus_table(spark, data_dirs["sample"]), "doc_id", "text")
    )
    for doc_id, *counts, digest, reported_spans in collect_rows(report):
        spans = find_reference_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(reported_spans.split(",")) and bool(
            serialized_spans
        ) == bool(reported_spans)
    plan = get_physical_plan(report)
    assert not uses_python_udf(plan) and "Exchange" not in plan


def test_rule_based_spans_match_reference_regexes_on_fuzzed_text(spark, model):
    rng = random.Random(1)
    fragments = [
        *"a_@.. -+()10\n😀é",
        "255",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        "4111111111111111",
        "+49 30",
        "123456",
    ]
    rows = list(
        enumerate(
            [
                None,
                "",
                "a@b.c_d@e.f",
                *("".join(rng.choices(fragments, k=30)) for _ in range(1500)),
            ]
        )
    )
    detections = collect_rows(
        find_personal_data(create_documents_df(spark, rows), model)
    )
    rule_based_spans = [
        (doc_id, [span[:3] for span in spans if span.is_certain])
        for doc_id, spans in detections
    ]
    assert_rows_equal(
        rule_based_spans,
        [(doc_id, find_reference_spans(text)) for doc_id, text in rows],
    )


def test_meets_recall_and_false_positive_targets_on_held_out_sentences(spark, model):
    examples = generate_synthetic_examples(spark, 1500, seed=7).select(
        "spans", detect_pii_spans(col("text"), model)
    )
    rows = collect_rows(examples)
    covered = [
        any(pred.start <= span.start and span.end <= pred.end for pred in predicted)
        for expected, predicted in rows
        for span in expected
    ]
    false_positives = [
        any(not span.is_certain for span in predicted)
        for expected, predicted in rows
        if not expected
    ]
    assert np.mean(covered) >= 0.95 and np.mean(false_positives) <= 0.04


def test_model_detects_additional_spans_from_format_and_context(spark, model):
    cases = {
        "Ring (212) 555-0147 today.": "Ring [PHONE] today.",
        "Write to jo [at] sample [dot] org soon": "Write to [EMAIL] soon",
        "Her SSN is 078-05-1120.": "Her SSN is [SSN].",
        "Pay DE89 3704 0044 0532 0130 00 now": "Pay [IBAN] now",
        "from 2001:db8::8a2e:370 again": "from [IP] again",
        "both 4111111111111111 10.1.2.3 here": "both [CARD] [IP] here",
        "Phone: 2125550147": "Phone: [PHONE]",
    }
    non_pii_texts = [
        "Order: 2125550147",
        "On 2024-05-17 at 10:30:15 we sold 1 250 000 units.",
        "We met at noon. Then left.",
    ]
    cases |= {text: text for text in non_pii_texts}
    redacted_df = redact_personal_data(
        create_documents_df(spark, list(enumerate(cases))), model
    )
    assert_rows_equal(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_redaction_handles_edge_cases_and_long_texts_and_preserves_other_columns(
    spark, model
):
    repetitive_text = f"{'a' * 200_000} {'1' * 200_000}x {'b.' * 50_000} @"
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "\ufeff😀 a@b.test,\ufeffé 1.2.3.4", "\ufeff😀 [EMAIL],\ufeffé [IP]"),
        (3, "me@1.2.3.4 x", "[EMAIL] x"),
        (3, "me@1.2.3.4 x", "[EMAIL] x"),
        (4, repetitive_text, repetitive_text),
        (5, "é a@b.test " * 10_000, "é [EMAIL] " * 10_000),
    ]
    docs = create_documents_df(
        spark,
        [(doc_id, text, -1) for doc_id, text, _ in cases],
        "doc_id LONG, text STRING, n_chars LONG",
    )
    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        (doc_id, redacted, -1 if redacted == original else len(redacted), "own spans")
        for doc_id, original, redacted in cases
    ]
    assert_rows_equal(
        redacted_df.select("doc_id", "text", "n_chars", "spans"), expected
    )
    assert redact_personal_data(docs.limit(0), model).count() == 0


def test_untrained_model_redacts_only_rule_based_spans(spark):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, 0))
    redacted_df = redact_personal_data(
        create_documents_df(spark, [(1, "a@b.test (212) 555-0147")]), untrained_model
    )
    assert collect_rows(redacted_df, "text") == [("[EMAIL] (212) 555-0147",)]


def test_boosted_trees_learn_feature_interaction_and_match_spark_expression(spark):
    features = np.random.default_rng(0).integers(6, size=(400, 3))
    labels = (features[:, 0] > 1) != (features[:, 1] > 3)
    trees = fit_boosted_trees(
        features[:300], labels[:300], trees=15, depth=3, learning_rate=0.5
    )
    margins = predict_margins(trees, features)
    assert np.array_equal(margins[300:] > 0, labels[300:])
    features_df = create_local_dataframe(
        spark, enumerate(features.tolist()), "row LONG, values ARRAY<INT>"
    )
    assert_rows_equal(
        features_df.select("row", margin_expression(trees, col("values"))),
        enumerate(margins.tolist()),
    )
