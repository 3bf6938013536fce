"""Tests that Arrow batch size is capped regardless of which operator runs first in a session."""

from functools import partial

import pytest

from wardledger.llm.batches import BATCH_BYTES
from wardledger.llm.quality import GradeModel, grade_documents, keep_good_documents
from wardledger.llm.secret_scan import find_secrets, redact_secrets
from wardledger.session import create_local_dataframe

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SAVED_MODEL = GradeModel([0.0, 1.0], [0.0], [], [])
OPERATORS = {
    "find_secrets": find_secrets,
    "redact_secrets": redact_secrets,
    "grade_documents": partial(grade_documents, model=SAVED_MODEL, min_grade=1),
    "keep_good_documents": partial(keep_good_documents, model=SAVED_MODEL, min_grade=1),
}


@pytest.fixture
def docs(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield create_local_dataframe(spark, [(1, "some words")], "doc_id LONG, text STRING")
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_caps_batch_size_when_unset(spark, docs, name):
    OPERATORS[name](docs)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == str(BATCH_BYTES)


def test_preserves_configured_batch_size(spark, docs):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "1m")
    find_secrets(docs)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "1m"
