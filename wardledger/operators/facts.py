"""Fact rows: typed measures keyed by month and provider version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, quarter

from wardledger.functions.measures import (
    count_non_null_measures,
    performance,
    cast_measures,
)
from wardledger.functions.text import Comparison, folded
from wardledger.schema import ATTENDANCE_COLUMNS, BREACH_COLUMNS, MEASURES


def build_fact_rows(
    df: DataFrame, versions: DataFrame, by_span: bool, compare: Comparison = folded
) -> DataFrame:
    """Build one fact per row of ``df``, which must be validated and have the file columns and ``month_start``.

    If ``by_span`` is true, each fact joins to the version valid in its month; otherwise ``versions`` must have
    one row per code. Unmatched facts get a null ``provider_key``. ``untyped_values`` is the number of non-null
    measures that could not be cast to a count.
    """
    facts = df.select(
        "month_start",
        "org_code",
        count_non_null_measures().alias("sent_values"),
        *cast_measures(),
    )
    facts = facts.withColumn(
        "untyped_values", col("sent_values") - count_non_null_measures()
    )
    return assign_provider_keys(facts, versions, by_span, compare)


def assign_provider_keys(
    facts: DataFrame, versions: DataFrame, by_span: bool, compare: Comparison = folded
) -> DataFrame:
    """Look up each typed fact's ``provider_key`` in ``versions``, replacing any existing key."""
    version_lookup = versions.select(
        compare("org_code").alias("version_code"),
        "provider_key",
        "valid_from",
        "valid_to",
    )
    join_condition = compare("org_code") == col("version_code")
    if by_span:
        join_condition &= expr("valid_from <= month_start AND month_start < valid_to")
    joined = facts.drop("provider_key").join(version_lookup, join_condition, "left")
    return joined.select(
        "month_start", "org_code", "provider_key", *MEASURES, "untyped_values"
    )


def check_fact_integrity(
    facts: DataFrame, providers: DataFrame, months: DataFrame
) -> DataFrame:
    """Return one row counting facts, values that failed to cast, and orphan facts missing a version or a month."""
    joined = facts.join(
        providers.selectExpr("provider_key", "true AS has_version"),
        "provider_key",
        "left",
    )
    monthly_counts = joined.groupBy("month_start").agg(
        expr("count(*) AS facts"),
        expr("sum(untyped_values) AS untyped_values"),
        expr("count(has_version) AS linked_facts"),
    )
    return monthly_counts.join(
        months.selectExpr("month_start", "true AS has_month"), "month_start", "left"
    ).selectExpr(
        "coalesce(sum(facts), 0) AS facts",
        "coalesce(sum(untyped_values), 0) AS untyped_values",
        "coalesce(sum(facts - IF(has_month, linked_facts, 0)), 0) AS orphans",
    )


def with_version_attribute(
    facts: DataFrame, providers: DataFrame, attribute: str
) -> DataFrame:
    """Enrich facts with the start date and the given attribute of their provider version."""
    versions = providers.select(
        "provider_key", col("valid_from").alias("version_from"), attribute
    )
    return facts.join(versions, "provider_key").select(
        "month_start", "org_code", *versions.columns, *MEASURES
    )


def aggregate_quarterly_performance(
    facts: DataFrame, providers: DataFrame, months: DataFrame
) -> DataFrame:
    """Aggregate activity and four-hour performance by quarter and by the parent on each fact's provider version.

    Facts are pre-aggregated by month and parent before the join to the month dimension.
    """
    activity = facts.selectExpr(
        "provider_key",
        "month_start",
        f"{' + '.join(f'zeroifnull({name})' for name in ATTENDANCE_COLUMNS)} AS attendances",
        f"{' + '.join(f'zeroifnull({name})' for name in BREACH_COLUMNS)} AS breaches",
    )
    sums = [
        F.sum("attendances").alias("attendances"),
        F.sum("breaches").alias("breaches"),
    ]
    return (
        activity.join(
            providers.select("provider_key", folded("parent_org").alias("parent_key")),
            "provider_key",
        )
        .groupBy("month_start", "parent_key")
        .agg(count("*").alias("fact_count"), *sums)
        .join(months, "month_start")
        .groupBy("calendar_year", quarter("month_start").alias("quarter"), "parent_key")
        .agg(
            count("*").alias("months_reported"),
            F.sum("fact_count").alias("fact_count"),
            *sums,
        )
        .withColumn("performance", performance())
    )
