"""Tests for the ordinal model against known parameters, and for the quality classifier on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import create_documents_df, random_text
from wardledger.llm.ordinal import fit_cumulative_link
from wardledger.llm.quality import (
    GradeModel,
    fit_grade_model,
    grade_documents,
    keep_good_documents,
)
from wardledger.llm.queries import (
    CLEAN,
    JUNK,
    TOXIC,
    labels_to_ratings,
    read_corpus_table,
)
from wardledger.llm.text_features import extract_hashed_features
from wardledger.session import create_local_dataframe

RATING_SCHEMA = "doc_id LONG, grade INT"


def test_fit_recovers_weights_and_ordered_thresholds_for_five_grades():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 0.0, 1.0])
    thresholds = np.array([-1.0, 0.2, 1.0, 2.5])
    features = rng.random((8000, 4)) < 0.4
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    fitted_weights, fitted_thresholds = fit_cumulative_link(
        *np.nonzero(features), levels, 4, lasso=0.01
    )
    assert fitted_weights == pytest.approx(weights, abs=0.15)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.15)


def test_keeps_clean_and_drops_junk_and_toxic_held_out_documents(spark, data_dirs):
    data_dir = data_dirs["large"]
    docs = read_corpus_table(spark, data_dir)
    ratings = labels_to_ratings(read_corpus_table(spark, data_dir, "labels"))
    model = fit_grade_model(docs, ratings.filter("doc_id % 3 != 0"))
    graded = (
        grade_documents(docs.filter("doc_id % 3 = 0"), model, CLEAN)
        .join(ratings, "doc_id")
        .toPandas()
    )
    means = graded.groupby("grade")[["kept", "expected_grade"]].mean()
    assert (
        means["kept"][CLEAN] >= 0.98
        and means["kept"][JUNK] <= 0.1
        and means["kept"][TOXIC] <= 0.06
    )
    assert means["expected_grade"].tolist() == pytest.approx(
        [TOXIC, JUNK, CLEAN], abs=0.3
    )


def test_most_severe_label_determines_grade(spark):
    labels = [
        (1, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, 0, 1),
        (5, None, 1),
        (6, 0, None),
        (7, 1, None),
        (8, None, 0),
    ]
    ratings = labels_to_ratings(
        create_local_dataframe(spark, labels, "doc_id LONG, quality INT, toxic INT")
    )
    assert_rows_equal(
        ratings,
        list(enumerate([CLEAN, JUNK, TOXIC, TOXIC, TOXIC, JUNK, None, None], 1)),
    )


def test_text_features_are_independent_of_batching():
    texts = ["", "One two two THREE!", " ", "a", random_text(300, 1), "two two"]
    row_indices, batch_features = extract_hashed_features(pa.array(texts))
    for i, text in enumerate(texts):
        assert (
            batch_features[row_indices == i].tolist()
            == extract_hashed_features(pa.array([text]))[1].tolist()
        )


def test_grades_edge_case_rows_and_does_not_truncate_long_texts(spark):
    training_rows = [(i, random_text(30, i) + " rubbish" * (i % 2)) for i in range(120)]
    ratings = [(i, 1 - i % 2) for i in range(120)] + [
        (0, None),
        (None, 1),
        (1, 1),
        (999, 7),
    ]
    model = fit_grade_model(
        create_documents_df(spark, [*training_rows, training_rows[0]]),
        create_local_dataframe(spark, ratings, RATING_SCHEMA),
        max_rated=100,
    )
    assert model.grades == [0, 1] and GradeModel.from_json(model.to_json()) == model

    long_text = random_text(150_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (None, "rubbish"),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text} Rubbish!"),
    ]
    docs = create_documents_df(spark, rows)
    graded = collect_rows(grade_documents(docs, model, 1), "doc_id", "score", "kept")
    scores = {doc_id: score for doc_id, score, _ in graded}
    assert scores[1] == scores[2] and sorted(
        doc_id for doc_id, _, is_kept in graded if is_kept
    ) == [1, 2, 3, 3]
    assert_rows_equal(keep_good_documents(docs, model, 1), docs.filter("doc_id <= 3"))
    assert grade_documents(docs.limit(0), model, 1).count() == 0


@pytest.mark.parametrize(("ratings", "expected_grade"), [([], None), ([(1, 0)], 0.0)])
def test_keeps_all_documents_when_ratings_are_uninformative(
    spark, ratings, expected_grade
):
    docs = create_documents_df(spark, [(1, "some text")])
    model = fit_grade_model(docs, create_local_dataframe(spark, ratings, RATING_SCHEMA))
    assert_rows_equal(
        grade_documents(docs, model, CLEAN), [(1, 0.0, expected_grade, 1.0, True)]
    )
