"""Detect passwords and keys in documents using known patterns and a compression-based novelty score."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    regexp_extract_all,
)

from wardledger.llm.batches import limit_batch_bytes
from wardledger.llm.frames import sanitized_text
from wardledger.llm.novelty import PREFILTER_PATTERN, SecretScanner
from wardledger.llm.spans import redact_documents

DICTIONARY_SIZE = 2_000
MIN_NOVELTY = 0.7
CONTEXT_CHARS = 512

# Two to eight alphabetic words in snake case or camel case. Digits are excluded to keep keys out of the dictionary.
_IDENTIFIER_PATTERN = r"(?<![\w+/-])[A-Za-z][a-z]{1,15}+(?:_[a-z]{2,16}+|[A-Z][a-z]{2,15}+){1,7}+(?![\w+/=-])"

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "novelty": pa.float64(),
        }
    )
)


def find_common_identifiers(docs: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """Return the top ``size`` identifiers by document frequency in the full corpus, with ties in code-point order."""
    may_have_identifiers = col("text").rlike("[a-z][A-Z_]")
    identifiers = array_distinct(
        regexp_extract_all("text", lit(_IDENTIFIER_PATTERN), 0)
    )
    counts = (
        docs.filter(may_have_identifiers)
        .select(explode(identifiers).alias("name"))
        .groupBy("name")
        .count()
    )
    return [
        row["name"]
        for row in counts.filter("count > 1").orderBy(desc("count"), "name").take(size)
    ]


def detect_secret_spans(
    text: Column,
    identifiers: Sequence[str],
    min_novelty: float = MIN_NOVELTY,
    context_chars: int = CONTEXT_CHARS,
) -> Column:
    """Return the secrets in non-null text as ``kind``, ``start``, ``end`` and ``novelty``, sorted by start and kind."""

    @arrow_udf("array<struct<kind: string, start: int, end: int, novelty: double>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(identifiers, min_novelty, context_chars)
        for texts in batches:
            findings = [[]] * len(texts)
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, PREFILTER_PATTERN)
            ):
                findings[row] = scanner.scan(texts[row].as_py())
            yield pa.array(findings, _FINDINGS_TYPE)

    return scan(text)


def find_secrets(docs: DataFrame, min_novelty: float = MIN_NOVELTY) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for each row, building the compression dictionary from the same documents.

    Null or empty text has no spans. Duplicate rows and rows with a null id are scanned like any other row.
    """
    limit_batch_bytes(docs.sparkSession)
    return docs.select(
        "doc_id",
        detect_secret_spans(
            sanitized_text(), find_common_identifiers(docs), min_novelty
        ).alias("spans"),
    )


def redact_secrets(docs: DataFrame, min_novelty: float = MIN_NOVELTY) -> DataFrame:
    """Return the input rows with each secret replaced by its kind in brackets."""
    limit_batch_bytes(docs.sparkSession)
    return redact_documents(
        docs,
        detect_secret_spans(
            sanitized_text(), find_common_identifiers(docs), min_novelty
        ),
    )
