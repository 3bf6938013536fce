"""Test secret detection against reference regexes and novelty scoring on keys and identifiers. All keys are fake."""

import hashlib
import random
import re
import string

import numpy as np

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import create_documents_df, random_text
from wardledger.llm.novelty import CODE_WORDS, SecretScanner
from wardledger.llm.queries import read_corpus_table, secret_report
from wardledger.llm.secret_scan import (
    CONTEXT_CHARS,
    MIN_NOVELTY,
    find_common_identifiers,
    find_secrets,
    redact_secrets,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

CODE_TEMPLATE = """def connect(settings, retries=3):
    session = Session(timeout=settings.timeout)
    credential = {}
    for attempt in range(retries):
        response = session.post(settings.endpoint, data=payload)
    return response.json()
"""


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_report_matches_reference_without_false_positives(spark, data_dirs):
    expected = []
    for doc_id, text in collect_rows(
        read_corpus_table(spark, data_dirs["sample"]), "doc_id", "text"
    ):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(secret_report(spark, data_dirs["sample"]), expected)


def test_known_secret_formats_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    parts = [
        *"\"' =:.é😀\n",
        "ToKen",
        "to\u212aen",
        "api_key",
        "apikey",
        "AKIA",
        "ABCD1234",
        "abcdef012345",
        "xyz",
    ]
    rows = list(
        enumerate(
            [
                None,
                "",
                "a" * 500_000,
                *("".join(rng.choices(parts, k=40)) for _ in range(1500)),
            ]
        )
    )
    rows += [
        rows[5],
        (None, "secret=abcdef"),
        (-1, f"{random_text(100_000, 2)} passwd: 'abcdefg'"),
    ]
    results = collect_rows(find_secrets(create_documents_df(spark, rows)))
    pattern_matches = [
        (doc_id, [span[:3] for span in spans if span.kind != "novel"])
        for doc_id, spans in results
    ]
    assert_rows_equal(
        pattern_matches, [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    )


def test_flags_random_keys_but_not_dictionary_word_identifiers():
    rng = random.Random(2)
    scanner = SecretScanner([], MIN_NOVELTY, CONTEXT_CHARS)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(16, 48)))
        for _ in range(300)
    ]
    identifiers = [
        "".join(word.title() for word in rng.sample(CODE_WORDS, rng.randint(3, 5)))
        for _ in range(300)
    ]
    assert (
        np.mean([bool(scanner.scan(CODE_TEMPLATE.format(f'"{key}"'))) for key in keys])
        >= 0.97
    )
    assert (
        np.mean(
            [
                bool(scanner.scan(CODE_TEMPLATE.format(identifier)))
                for identifier in identifiers
            ]
        )
        <= 0.03
    )
    assert not any(scanner.scan(f"The checksum of the image is {key}.") for key in keys)


def test_corpus_dictionary_allows_common_identifiers_but_not_repeated_keys(spark):
    identifier = "zorblaxQuuxifyWidgetry"
    key = "q7Zp3LxV9mTc2RbK8wYd"
    assert SecretScanner([], MIN_NOVELTY, CONTEXT_CHARS).scan(
        CODE_TEMPLATE.format(identifier)
    )
    texts = [
        CODE_TEMPLATE.format(identifier),
        f"call {identifier}()",
        *[f"Bearer {key} or Bearer {key}"] * 5,
    ]
    texts += [f"db://jo:{key}@db.test", None]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    assert find_common_identifiers(docs_df) == [identifier]
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        enumerate(text and text.replace(key, "[NOVEL]") for text in texts),
    )


def test_empty_table_has_no_secrets(spark):
    assert find_secrets(create_documents_df(spark, [])).count() == 0
