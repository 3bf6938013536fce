"""Predefined corpus queries: functions of ``(spark, data_dir)`` that apply one operator to a whole table.

The data directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as ``<name>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size, when

from wardledger.llm.mixing import MixConfig, plan_mix
from wardledger.llm.near_duplicates import find_near_duplicate_groups
from wardledger.llm.neighbours import find_nearest_neighbours
from wardledger.llm.packing import tokenize_and_chunk, assign_sequence_ids
from wardledger.llm.personal_data import SpanModel, find_personal_data, fit_span_model
from wardledger.llm.personal_examples import generate_synthetic_examples
from wardledger.llm.quality import GradeModel, fit_grade_model, grade_documents
from wardledger.llm.repeats import WINDOW_WORDS, remove_repeats
from wardledger.llm.secret_scan import find_secrets
from wardledger.llm.spans import format_spans
from wardledger.llm.url_filter import UrlRule, classify_urls, create_rules_df
from wardledger.session import materialize_to_parquet

# Grades derived from the two labels: harmful, low quality, and suitable for training. Toxic ranks lowest so that each
# insult lowers the score further. As a middle grade it would keep their weights so small that one insult could pass.
TOXIC, JUNK, CLEAN = range(3)

STANDARD_MIX = MixConfig(weights=(3, 1, 2), budget_share=1.5, max_repeats=2)

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Vectors whose id is a multiple of this are used as queries in the nearest-neighbour search.
QUERY_SAMPLE_INTERVAL = 50


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def labels_to_ratings(labels_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``grade`` of its worst label (null if neither label is bad and one is missing)."""
    is_readable = col("quality") != 0
    is_toxic = col("toxic") != 0
    grade = (
        when(is_toxic, TOXIC)
        .when(~is_readable, JUNK)
        .when(is_readable & ~is_toxic, CLEAN)
    )
    return labels_df.select("doc_id", grade.alias("grade"))


def fit_corpus_grade_model(spark: SparkSession, data_dir: str) -> GradeModel:
    """Fit the corpus quality model on the labels that map to a non-null grade."""
    ratings_df = labels_to_ratings(read_corpus_table(spark, data_dir, "labels"))
    return fit_grade_model(read_corpus_table(spark, data_dir), ratings_df)


def fit_default_span_model(spark: SparkSession) -> SpanModel:
    """Fit the PII model on synthetic examples, so no annotated data is required."""
    return fit_span_model(generate_synthetic_examples(spark))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each query vector among all embeddings."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return plan_mix(read_corpus_table(spark, data_dir), STANDARD_MIX)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and the rule or reputation that determined it."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeated-passage statistics for each document and a digest of the remaining text.

    ``n_repeated`` counts the removed bytes plus the bytes of repeated passages over 50 words that were not removed.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return aggregate(
            spans_col,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    return remove_repeats(
        read_corpus_table(spark, data_dir), window_words=WINDOW_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths("repeats").alias("n_repeated"),
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and batch assignment of each document chunk, with a checksum of its token ids."""
    chunks_df = tokenize_and_chunk(read_corpus_table(spark, data_dir))
    chunks_df = chunks_df.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_sequence_ids(materialize_to_parquet(chunks_df))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the certain spans, plus a list of all spans."""
    spans_df = find_personal_data(
        read_corpus_table(spark, data_dir), fit_default_span_model(spark)
    )
    return _build_span_report(
        spans_df,
        F.filter("spans", lambda span: span["is_certain"]),
        ("email", "ip", "card", "phone"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it is kept."""
    return grade_documents(
        read_corpus_table(spark, data_dir),
        fit_corpus_grade_model(spark, data_dir),
        CLEAN,
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the spans in known formats, plus a list of all spans."""
    spans_df = find_secrets(read_corpus_table(spark, data_dir))
    return _build_span_report(
        spans_df,
        F.filter("spans", lambda span: span["kind"] != "novel"),
        ("assign", "access", "hex"),
    )


def _build_span_report(
    spans_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return spans_df.withColumn("base", base_spans).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
