"""Document quality classifier: ordinal regression on graded ratings, using hashed text features.

The model is fitted on a bounded sample of rated documents and then scores any number of documents without a shuffle.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    lit,
    log,
    when,
    xxhash64,
)

from wardledger.llm.batches import (
    limit_batch_bytes,
    to_list_array,
    map_texts,
    slice_by_bytes,
)
from wardledger.llm.frames import get_texts_by_id, sanitized_text
from wardledger.llm.ordinal import fit_cumulative_link
from wardledger.llm.text_features import extract_hashed_features
from wardledger.session import broadcast_if_small, materialize_to_parquet

MAX_RATED_DOCS = 20_000
MAX_FEATURES = 2_000

# Minimum G-test statistic between a feature and the grade for the feature to be selected (p-value of about 0.001).
_MIN_G_STATISTIC = 14.0


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model with ``weights`` for sorted hashed ``features`` and ``thresholds`` between ascending ``grades``."""

    grades: list[float]
    thresholds: list[float]
    features: list[int]
    weights: list[float]

    def to_json(self) -> str:
        """Serialize the model to a JSON string that ``from_json`` can load."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "GradeModel":
        """Load a model serialized by ``to_json``."""
        return cls(**json.loads(json_str))

    def score(self, text: Column) -> Column:
        """Return the sum of the feature weights for a non-null text."""
        features = pa.array(self.features, pa.int64())
        weights = np.array([*self.weights, 0.0])

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for row_slice in slice_by_bytes(texts):
                doc_indices, hashes = extract_hashed_features(texts[row_slice])
                weight_indices = (
                    pc.index_in(hashes, features).fill_null(len(features)).to_numpy()
                )
                scores[row_slice] = np.bincount(
                    doc_indices,
                    weights[weight_indices],
                    row_slice.stop - row_slice.start,
                )
            return pa.array(scores)

        return quality_score(text)

    def tail_probability(self, score: Column, min_grade: float) -> Column:
        """Return P(grade >= ``min_grade``), or 1 if all or none of the training grades are below ``min_grade``."""
        num_lower_grades = sum(grade < min_grade for grade in self.grades)
        if num_lower_grades in (0, len(self.grades)):
            return lit(1.0)
        return 1 / (1 + exp(self.thresholds[num_lower_grades - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        """Return the expected grade, or null if the model was fitted without any ratings."""
        grade_pairs = zip(self.grades, self.grades[1:], strict=False)
        lowest_grade = lit(min(self.grades, default=None)).cast("double")
        return sum(
            (
                (higher - lower) * self.tail_probability(score, higher)
                for lower, higher in grade_pairs
            ),
            lowest_grade,
        )


def fit_grade_model(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    max_rated: int = MAX_RATED_DOCS,
    max_features: int = MAX_FEATURES,
    l1_penalty: float = 0.06,
    seed: int = 0,
) -> GradeModel:
    """Fit a quality model on ``ratings_df`` (``doc_id`` and a numeric ``grade`` with few levels; higher is better).

    Samples at most ``max_rated`` rated documents by seeded hash and selects up to ``max_features`` of their most
    informative features. Null grades and unknown ids are ignored. A document with multiple ratings gets its lowest
    grade. With fewer than two distinct grades, the model has no weights and keeps every document.
    """
    docs_df = get_texts_by_id(docs_df)
    sampled_ratings_df = (
        ratings_df.select(col("doc_id").cast("long"), col("grade").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs_df, "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_rated)
    )
    sampled_texts_df = docs_df.join(broadcast_if_small(sampled_ratings_df), "doc_id")
    training_df = materialize_to_parquet(
        map_texts(sampled_texts_df, _extract_feature_lists, "features ARRAY<LONG>")
    )
    grade_counts = dict(sorted(training_df.groupBy("grade").count().collect()))
    if len(grade_counts) < 2:
        return GradeModel([*grade_counts], [], [], [])

    features = _select_features(training_df, grade_counts, max_features)
    is_selected_sql = (
        f"feature IN ({', '.join(map(str, features))})" if features else "false"
    )
    examples = training_df.withColumn(
        "features", expr(f"filter(features, feature -> {is_selected_sql})")
    ).toArrow()
    examples = examples.sort_by("doc_id")
    row_indices = np.repeat(
        np.arange(len(examples)), pc.list_value_length(examples["features"]).to_numpy()
    )
    column_indices = np.searchsorted(
        features, pc.list_flatten(examples["features"]).to_numpy()
    )
    levels = np.searchsorted([*grade_counts], examples["grade"].to_numpy())
    weights, thresholds = fit_cumulative_link(
        row_indices, column_indices, levels, len(features), l1_penalty
    )
    nonzero = np.flatnonzero(weights).tolist()
    return GradeModel(
        [*grade_counts],
        thresholds.tolist(),
        [features[index] for index in nonzero],
        weights[nonzero].tolist(),
    )


def grade_documents(
    docs_df: DataFrame,
    model: GradeModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    A document is kept if its tail probability, P(grade >= ``min_grade``), is at least ``min_probability``. A null text
    is treated as empty. Duplicate rows and rows with null ids are graded like any other.
    """
    limit_batch_bytes(docs_df.sparkSession)
    tail_probability = model.tail_probability(col("score"), min_grade)
    return docs_df.select(
        "doc_id", model.score(sanitized_text()).alias("score")
    ).withColumns(
        {
            "expected_grade": model.expected_grade(col("score")),
            "tail_probability": tail_probability,
            "kept": tail_probability >= min_probability,
        }
    )


def keep_good_documents(
    docs_df: DataFrame,
    model: GradeModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` marks as kept, leaving all columns unchanged."""
    limit_batch_bytes(docs_df.sparkSession)
    return docs_df.filter(
        model.tail_probability(model.score(sanitized_text()), min_grade)
        >= min_probability
    )


def _extract_feature_lists(texts: pa.Array) -> list[pa.Array]:
    doc_indices, hashes = extract_hashed_features(texts)
    return [to_list_array(hashes, np.bincount(doc_indices, minlength=len(texts)))]


def _select_features(
    training_df: DataFrame, grade_counts: dict[float, int], max_features: int
) -> list[int]:
    """Select the features most associated with the grade by G-test, and return their hashes in ascending order."""
    num_docs = sum(grade_counts.values())

    def compute_g_term(observed: Column, marginal: Column, grade: float) -> Column:
        return when(
            observed > 0,
            2 * observed * log(observed * num_docs / (marginal * grade_counts[grade])),
        ).otherwise(0.0)

    doc_freq = count("*")
    doc_freq_by_grade = {
        grade: count_if(col("grade") == grade) for grade in grade_counts
    }
    g_statistic = sum(
        compute_g_term(observed, doc_freq, grade)
        + compute_g_term(grade_counts[grade] - observed, num_docs - doc_freq, grade)
        for grade, observed in doc_freq_by_grade.items()
    )
    top_features = (
        training_df.select("grade", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(g_statistic.alias("evidence"))
        .filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "feature")
        .take(max_features)
    )
    return sorted(row["feature"] for row in top_features)
