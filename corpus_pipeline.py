"""Build training sequences from raw documents: filter by quality, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables. Every stage except the last
preserves its input schema. Intermediate results are materialized to shared storage, so losing an executor only
requires recomputing part of one stage. All stages accept empty input, and the first four pass extra columns through
unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wardledger.llm.mixing import mix_documents
from wardledger.llm.near_duplicates import drop_near_duplicates
from wardledger.llm.packing import tokenize_and_chunk, assign_sequence_ids
from wardledger.llm.personal_data import redact_personal_data
from wardledger.llm.quality import keep_good_documents
from wardledger.llm.queries import (
    CLEAN,
    STANDARD_MIX,
    fit_corpus_grade_model,
    read_corpus_table,
    fit_default_span_model,
)
from wardledger.session import materialize_to_parquet


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than junk or toxic. Null text is graded as an empty string."""
    return keep_good_documents(docs, fit_corpus_grade_model(spark, sf_dir), CLEAN)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (lowest ID). Retain texts with no words and drop rows with null IDs."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. No rows are dropped; null and PII-free texts are unchanged."""
    return redact_personal_data(docs, fit_default_span_model(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Drop rows with no words or a null ID."""
    return mix_documents(docs, STANDARD_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with token IDs and their checksum. Duplicate rows are each packed."""
    return assign_sequence_ids(tokenize_and_chunk(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality", select_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)
