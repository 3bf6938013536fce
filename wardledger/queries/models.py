"""Queries that fit a model and return its estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.models import absence, attendance, case_mix, imputation, matching
from wardledger.queries.inputs import read_monthly_rows
from wardledger.sources.tables import read_table

# Review labels for changes on or after this date are held out as the match model's test set.
MATCH_TRAINING_END = date(2025, 1, 1)


def missing_month_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute attendances for the months in which a provider did not report."""
    return imputation.impute_missing_months(read_monthly_rows(spark, data_dir))


def attendance_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each provider's attendances."""
    return attendance.fit_linear_trends(read_monthly_rows(spark, data_dir))


def attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the attendance forecast on the last three months, training on the earlier months."""
    return attendance.backtest_forecast(read_monthly_rows(spark, data_dir))


def expected_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each provider's breach share from its size, its department mix and the season."""
    return case_mix.predict_breach_shares(read_monthly_rows(spark, data_dir))


def provider_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into six peer groups by size and department mix."""
    return case_mix.cluster_peer_groups(read_monthly_rows(spark, data_dir))


def absence_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a provider reports again after missing a month."""
    return absence.predict_return_probabilities(read_monthly_rows(spark, data_dir))


def recode_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability for each recent or unreviewed pair of removed and added providers."""
    return matching.predict_match_probabilities(
        read_table(spark, data_dir, "recode_reviews"), MATCH_TRAINING_END
    )
