"""Tests for the models: accuracy on held-out months, data leakage and edge cases."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, expr, lit, lower, reverse

from tests.builders import month, build_monthly_rows
from tests.compare import assert_rows_equal, compute_exact_metrics
from wardledger.models import absence, attendance, case_mix, imputation, matching
from wardledger.queries.models import MATCH_TRAINING_END
from wardledger.schema import BREACH_COLUMNS
from wardledger.sources.tables import read_table

on_sample_and_edge_case_tables = pytest.mark.parametrize("tables", ["sample", "odd"])


@pytest.fixture(scope="module")
def files(spark, data_dirs):
    return {
        dataset: read_table(spark, data_dir, "monthly_returns")
        for dataset, data_dir in data_dirs.items()
    }


def assert_exact_metrics(result_pdf, metrics_name, data_dir):
    """Assert that the result matches the named reference metrics in the columns that can be computed exactly."""
    expected_pdf = compute_exact_metrics(metrics_name, data_dir)
    assert_rows_equal(
        result_pdf[expected_pdf.columns].itertuples(index=False),
        expected_pdf.itertuples(index=False),
    )


def make_provider_with_visits(org_code, attendances):
    return org_code, "N", org_code, {"att_type1": str(attendances)}


def test_trend_uses_calendar_months_and_has_zero_slope_for_constant_series(spark):
    months = {
        month_number: [
            make_provider_with_visits("up", 10 * month_number),
            make_provider_with_visits("flat", 7),
        ]
        for month_number in (1, 2, 4, 7, 8, 13)
    }
    months[1].append(make_provider_with_visits("brief", 1))
    assert_rows_equal(
        attendance.fit_linear_trends(build_monthly_rows(spark, months)),
        [("up", 6, 350 / 6, 10.0, 140.0), ("flat", 6, 7.0, 0.0, 7.0)],
    )


def test_small_slope_retains_precision_with_large_values(spark):
    counts = [0, 999_999_999, 0, 0, 0, 999_999_999, 1]
    months = {
        month_number: [make_provider_with_visits("A", count)]
        for month_number, count in enumerate(counts, 1)
    }
    assert (
        attendance.fit_linear_trends(build_monthly_rows(spark, months))
        .first()
        .monthly_slope
        == 3 / 28
    )


@on_sample_and_edge_case_tables
def test_forecasts_cover_held_out_returns_and_beat_last_value_baseline(
    files, data_dirs, tables
):
    result_pdf = attendance.backtest_forecast(files[tables]).toPandas()
    assert_exact_metrics(result_pdf, "held_out_attendances", data_dirs[tables])
    assert result_pdf.forecast.between(0, np.inf, inclusive="left").all()
    errors = (
        result_pdf[["forecast", "baseline"]]
        .sub(result_pdf.attendances, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast <= 0.8 * errors.baseline


def test_forecast_is_robust_to_tenfold_outlier_and_zeros(spark):
    months = {
        month_number: [
            make_provider_with_visits("A", 1000 if month_number == 12 else 100),
            make_provider_with_visits("idle", 0),
        ]
        for month_number in range(1, 16)
    }
    forecasts_df = attendance.backtest_forecast(build_monthly_rows(spark, months))
    assert_rows_equal(
        forecasts_df.select("org_code", "baseline", "forecast"),
        [("A", 1000, 100.0), ("idle", 0, 0.0)] * 3,
    )


def test_held_out_values_do_not_leak_into_forecasts(files):
    modified_df = files["small"].withColumn(
        "att_type1", expr("IF(file_name >= '2025-10', '123456', att_type1)")
    )
    assert_rows_equal(
        *(
            attendance.backtest_forecast(df).drop("attendances")
            for df in (files["small"], modified_df)
        )
    )


@on_sample_and_edge_case_tables
def test_expected_breach_shares_cover_held_out_returns(files, data_dirs, tables):
    result_pdf = case_mix.predict_breach_shares(files[tables]).toPandas()
    assert_exact_metrics(result_pdf, "held_out_breach_shares", data_dirs[tables])
    assert result_pdf.expected_share.between(0, 1).all()


def test_expected_breach_shares_halve_mean_baseline_error(files, data_dirs):
    result_pdf = case_mix.predict_breach_shares(files["sample"]).toPandas()
    returns_pdf = compute_exact_metrics("active_returns", data_dirs["sample"])
    train_pdf = returns_pdf[returns_pdf.month_start < result_pdf.month_start.min()]
    baseline = (train_pdf.breaches / train_pdf.attendances).clip(upper=1).mean()
    assert (result_pdf.expected_share - result_pdf.breach_share).abs().mean() <= (
        baseline - result_pdf.breach_share
    ).abs().mean() / 2


def test_expected_breach_shares_ignore_codes_names_and_held_out_breaches(files):
    overrides = {
        name: expr(f"IF(file_name >= '2025-10', '0', {name})")
        for name in BREACH_COLUMNS
    }
    modified_df = files["small"].withColumns(
        overrides | {"org_code": reverse("org_code"), "org_name": lit("Other")}
    )
    assert_rows_equal(
        case_mix.predict_breach_shares(modified_df).select(
            reverse("org_code"), "month_start", "expected_share"
        ),
        case_mix.predict_breach_shares(files["small"]).drop("breach_share"),
    )


@on_sample_and_edge_case_tables
def test_peer_groups_are_compact_and_assign_providers_to_nearest_centroid(
    files, data_dirs, tables
):
    result_pdf = case_mix.cluster_peer_groups(files[tables]).toPandas()
    assert_exact_metrics(result_pdf, "provider_profiles", data_dirs[tables])

    features = result_pdf.drop(columns=["org_code", "peer_group"])
    centroids = features.groupby(result_pdf.peer_group).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), centroids.index.get_indexer(result_pdf.peer_group)
    ]
    assert result_pdf.peer_group.between(0, 5).all()
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.2 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_providers_than_peer_groups(spark):
    groups_df = case_mix.cluster_peer_groups(
        build_monthly_rows(
            spark,
            {
                1: [
                    make_provider_with_visits("A", 10),
                    make_provider_with_visits("B", 10),
                    make_provider_with_visits("idle", 0),
                ]
            },
        )
    )
    assert_rows_equal(groups_df.select("org_code", "peer_group"), [("A", 0), ("B", 0)])


@on_sample_and_edge_case_tables
def test_every_recent_absence_has_outcome_and_probability(files, data_dirs, tables):
    result_pdf = absence.predict_return_probabilities(files[tables]).toPandas()
    assert_exact_metrics(result_pdf, "recent_absences", data_dirs[tables])
    assert result_pdf.probability.between(0, 1).all()


def test_return_probabilities_meet_minimum_auc(files):
    result_pdf = absence.predict_return_probabilities(files["sample"]).toPandas()
    positive_scores, negative_scores = (
        result_pdf.probability[result_pdf.came_back == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert len(result_pdf) >= 80
    assert np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2 >= 0.65


def test_future_months_do_not_leak_into_return_probabilities(files):
    filtered_df = files["sample"].filter("file_name < '2025-08' OR org_code < 'R'")
    is_within_cutoff = col("missed_month") <= lit(date(2025, 7, 1))
    scored_dfs = (
        absence.predict_return_probabilities(df).filter(is_within_cutoff)
        for df in (files["sample"], filtered_df)
    )
    assert_rows_equal(*(scored_df.drop("came_back") for scored_df in scored_dfs))


def test_match_predictions_depend_only_on_normalized_features(spark, data_dirs):
    pairs_df = read_table(spark, data_dirs["sample"], "recode_reviews")
    scored_df = matching.predict_match_probabilities(pairs_df, MATCH_TRAINING_END)
    assert (
        scored_df.selectExpr("avg(CAST(predicted = same_provider AS INT))").first()[0]
        >= 0.8
    )

    is_held_out = col("change_month") >= lit(MATCH_TRAINING_END)
    modified_df = pairs_df.withColumns(
        {
            "same_provider": col("same_provider") != is_held_out,
            "old_name": concat(lit("\t"), lower("old_name")),
            "new_parent": concat(lower("new_parent"), lit(" ")),
        }
    )
    rescored_df = matching.predict_match_probabilities(modified_df, MATCH_TRAINING_END)
    assert_rows_equal(
        rescored_df.drop("same_provider"), scored_df.drop("same_provider")
    )


@pytest.mark.parametrize("train_before", [MATCH_TRAINING_END, date(1990, 1, 1)])
def test_all_non_training_pairs_are_scored_despite_missing_values(
    spark, data_dirs, train_before
):
    pairs_df = read_table(spark, data_dirs["odd"], "recode_reviews")
    result_pdf = matching.predict_match_probabilities(pairs_df, train_before).toPandas()
    expected_pairs = [
        pair
        for pair in pairs_df.collect()
        if pair.same_provider is None or pair.change_month >= train_before
    ]
    assert sorted(result_pdf.review_id) == sorted(
        pair.review_id for pair in expected_pairs
    )
    assert result_pdf.probability.between(0, 1).all()
    assert result_pdf.predicted.equals(result_pdf.probability >= 0.5)


@on_sample_and_edge_case_tables
def test_imputed_months_match_iterative_proportional_fitting(files, data_dirs, tables):
    returns_pdf = compute_exact_metrics("active_returns", data_dirs[tables])
    pivot_pdf = returns_pdf.pivot(
        index="org_code", columns="month_start", values="attendances"
    )
    is_reported, month_factors = pivot_pdf.notna().to_numpy(), np.ones(
        pivot_pdf.shape[1]
    )
    for _ in range(2000):
        provider_factors = pivot_pdf.sum(axis=1).to_numpy() / (
            is_reported @ month_factors
        )
        month_factors = pivot_pdf.sum(axis=0).to_numpy() / (
            provider_factors @ is_reported
        )

    is_gap = (
        pivot_pdf.isna()
        & pivot_pdf.ffill(axis=1).notna()
        & pivot_pdf.bfill(axis=1).notna()
    )
    expected = [
        (
            pivot_pdf.index[i],
            pivot_pdf.columns[j],
            provider_factors[i] * month_factors[j],
        )
        for i, j in np.argwhere(is_gap)
    ]
    assert_rows_equal(imputation.impute_missing_months(files[tables]), expected)


def test_month_in_disconnected_component_is_not_imputed(spark):
    months = {
        1: [make_provider_with_visits("A", 10), make_provider_with_visits("B", 100)],
        2: [make_provider_with_visits("A", 0), make_provider_with_visits("B", 300)],
        3: [make_provider_with_visits("alone", 5)],
        4: [make_provider_with_visits("A", 20), make_provider_with_visits("B", 200)],
    }
    assert_rows_equal(
        imputation.impute_missing_months(build_monthly_rows(spark, months)),
        [("A", month(2), 30.0)],
    )
