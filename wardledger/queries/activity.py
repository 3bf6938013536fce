"""Exact and approximate queries on attendances and four-hour performance."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators.revisions import compute_monthly_impact
from wardledger.plans import publishing
from wardledger.queries.inputs import read_monthly_rows, create_store
from wardledger.reports import activity, sketches
from wardledger.sources.tables import read_table


def four_hour_performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the dashboard table: performance by month and parent, with subtotals."""
    store = create_store(spark)
    publishing.refresh_dashboard(store, read_monthly_rows(spark, data_dir))
    return store.read(publishing.DASHBOARD)


def department_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings, breaches and admissions by month and department type."""
    return activity.aggregate_by_department_type(read_monthly_rows(spark, data_dir))


def admission_wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize emergency admissions per route and long waits for a bed, by month and parent."""
    return activity.summarize_admission_waits(read_monthly_rows(spark, data_dir))


def provider_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by four-hour performance within each month and parent."""
    return activity.build_league_table(read_monthly_rows(spark, data_dir))


def long_wait_top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten providers by number of waits over twelve hours."""
    return activity.rank_providers_by_long_waits(read_monthly_rows(spark, data_dir))


def rolling_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provider's rolling totals over twelve calendar months for each monthly return."""
    return activity.compute_rolling_year_totals(read_monthly_rows(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year growth per parent, using only providers that reported in both years."""
    return activity.compute_yoy_growth(read_monthly_rows(spark, data_dir))


def parent_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendances per parent, both as originally reported and restated to the latest hierarchy."""
    return activity.restate_by_latest_parent(read_monthly_rows(spark, data_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of late revisions on each month's totals."""
    return compute_monthly_impact(
        read_monthly_rows(spark, data_dir),
        read_table(spark, data_dir, "revised_returns"),
    )


def approx_distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct provider counts by year and parent from stored monthly sketches."""
    store = create_store(spark)
    publishing.add_provider_sketches(store, read_monthly_rows(spark, data_dir))
    return sketches.estimate_distinct_providers(
        store.read(publishing.PROVIDER_SKETCHES)
    )


def approx_performance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of four-hour performance for each month."""
    return sketches.estimate_performance_quantiles(read_monthly_rows(spark, data_dir))


def approx_heavy_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: parents that account for at least 1% of all provider rows."""
    return sketches.find_heavy_hitter_parents(read_monthly_rows(spark, data_dir))


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of codes shared by each pair of monthly files."""
    return sketches.estimate_file_overlaps(read_monthly_rows(spark, data_dir))
