"""Attendance and four-hour performance reports by month, parent organization and provider."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    first,
    get,
    grouping_id,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from wardledger.functions.measures import (
    total_admissions,
    attendances,
    breaches,
    sum_counts,
    count_value,
    department_attendances,
    performance,
)
from wardledger.functions.text import folded
from wardledger.operators.calendar import calendar_month_window, lag_months
from wardledger.operators.groups import with_rank
from wardledger.operators.returns import get_provider_returns
from wardledger.schema import DEPARTMENT_TYPES
from wardledger.session import checkpointed


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def grain_label(outer: str, inner: str) -> Column:
    """Return a ``grain`` column that labels each row's aggregation level in a two-column cube."""
    levels = lit([f"{outer}_{inner}", outer, inner, "all"])
    return get(levels, grouping_id().cast("int")).alias("grain")


def aggregate_by_parent_month(rows: DataFrame, **extra_measures: Column) -> DataFrame:
    """Count returns and sum attendances, breaches and any extra measures by month and normalized parent."""
    measures = {"attendances": attendances(), "breaches": breaches(), **extra_measures}
    returns = get_provider_returns(rows, parent_key=folded("parent_org"), **measures)
    return returns.groupBy("month_start", "parent_key").agg(
        count("*").alias("return_count"), *_sums(*measures)
    )


def build_performance_rollup(rows: DataFrame) -> DataFrame:
    """Aggregate activity, performance and admission rate by month and parent, with subtotals and a grand total."""
    measure_columns = ["return_count", "attendances", "breaches", "admissions"]
    return (
        aggregate_by_parent_month(rows, admissions=total_admissions())
        .cube("month_start", "parent_key")
        .agg(grain_label("month", "parent"), *_sums(*measure_columns))
        .select(
            "grain",
            "month_start",
            "parent_key",
            *measure_columns,
            performance().alias("performance"),
            try_divide("admissions", "attendances").alias("admission_rate"),
        )
    )


def aggregate_by_department_type(rows: DataFrame) -> DataFrame:
    """Aggregate active providers, attendances, bookings, breaches and admissions by month and department type."""
    measures = {}
    for dept_type in DEPARTMENT_TYPES:
        measures[f"attendances_{dept_type}"] = department_attendances(dept_type)
        measures[f"booked_{dept_type}"] = sum_counts([f"att_booked_{dept_type}"])
        measures[f"breaches_{dept_type}"] = sum_counts(
            [f"over4h_{dept_type}", f"over4h_booked_{dept_type}"]
        )
        measures[f"admissions_{dept_type}"] = sum_counts([f"adm_{dept_type}"])
    totals = (
        struct(
            lit(dept_type).alias("department_type"),
            expr(f"count_if(attendances_{dept_type} > 0) AS provider_count"),
            *(
                F.sum(f"{name}_{dept_type}").alias(name)
                for name in ("attendances", "booked", "breaches", "admissions")
            ),
        )
        for dept_type in DEPARTMENT_TYPES
    )
    return (
        get_provider_returns(rows, **measures)
        .groupBy("month_start")
        .agg(array(*totals).alias("departments"))
        .select("month_start", inline("departments"))
        .withColumn("performance", performance())
    )


def summarize_admission_waits(rows: DataFrame) -> DataFrame:
    """Sum emergency admissions by route and long waits for a bed, per month and parent."""
    measures = {
        "admissions": total_admissions(),
        "direct_admissions": sum_counts(["direct_admissions"]),
        "waits_4_12h": sum_counts(["wait_4_12h"]),
        "waits_12h_plus": sum_counts(["wait_12h_plus"]),
    }
    return (
        get_provider_returns(rows, parent_key=folded("parent_org"), **measures)
        .groupBy("month_start", "parent_key")
        .agg(*_sums(*measures))
        .withColumn(
            "delayed_share",
            expr("try_divide(waits_4_12h + waits_12h_plus, admissions)"),
        )
    )


def build_league_table(rows: DataFrame) -> DataFrame:
    """Rank active providers by performance within each parent and month, and add the previous month's rank."""
    returns = get_provider_returns(
        rows,
        parent_key=folded("parent_org"),
        attendances=attendances(),
        breaches=breaches(),
    )
    scored = (
        returns.filter("attendances > 0")
        .withColumn("performance", performance())
        .drop("attendances", "breaches")
    )
    ranked = with_rank(
        checkpointed(scored),
        ["month_start", "parent_key"],
        "performance",
        spread_by="org_code",
    )
    return ranked.select(
        "month_start",
        "org_code",
        "parent_key",
        "performance",
        col("rank").alias("league_rank"),
        col("group_size").alias("peer_count"),
    ).withColumn("previous_rank", lag_months("league_rank", 1, per="org_code"))


def rank_providers_by_long_waits(rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` providers by waits over twelve hours, with their share of the monthly total."""
    returns = get_provider_returns(
        rows, "org_name", "parent_org", long_waits=count_value("wait_12h_plus")
    )
    long_wait_returns = checkpointed(returns.filter("long_waits > 0"))
    rank = row_number().over(
        Window.partitionBy("month_start").orderBy(desc("long_waits"), "org_code")
    )
    # Spark applies this limit inside every task before the shuffle, so no task receives a whole month.
    top_providers = long_wait_returns.withColumn("place", rank).filter(
        col("place") <= top_n
    )
    totals = long_wait_returns.groupBy("month_start").agg(
        F.sum("long_waits").alias("all_waits")
    )
    return top_providers.join(totals, "month_start").selectExpr(
        "month_start",
        "place",
        "org_code",
        "org_name",
        "parent_org",
        "long_waits",
        "long_waits / all_waits AS month_share",
    )


def compute_rolling_year_totals(rows: DataFrame) -> DataFrame:
    """Compute provider totals over a rolling window of twelve calendar months ending at each return."""
    year_window = calendar_month_window("org_code").rangeBetween(-11, 0)
    return (
        get_provider_returns(rows, attendances=attendances(), breaches=breaches())
        .select(
            "org_code",
            "month_start",
            "attendances",
            count("*").over(year_window).cast("int").alias("months_reported"),
            F.sum("attendances").over(year_window).alias("year_attendances"),
            F.sum("breaches").over(year_window).alias("year_breaches"),
        )
        .withColumn(
            "year_performance", performance("year_breaches", "year_attendances")
        )
    )


def compute_yoy_growth(rows: DataFrame) -> DataFrame:
    """Compute year-over-year attendance growth by month and parent, for codes that reported in both months."""
    return (
        get_provider_returns(
            rows, parent_key=folded("parent_org"), attendances=attendances()
        )
        .withColumn("prior_attendances", lag_months("attendances", 12, per="org_code"))
        .filter("prior_attendances IS NOT NULL")
        .groupBy("month_start", "parent_key")
        .agg(
            count("*").alias("provider_count"),
            *_sums("attendances", "prior_attendances"),
        )
        .withColumn("growth", try_divide("attendances", "prior_attendances") - 1)
    )


def restate_by_latest_parent(rows: DataFrame) -> DataFrame:
    """Sum monthly attendances by parent, both as reported and restated under each provider's latest parent."""
    latest_first = Window.partitionBy("org_code").orderBy(desc("month_start"))
    parent_totals = (
        get_provider_returns(
            rows, own_parent=folded("parent_org"), attendances=attendances()
        )
        .withColumn("latest_parent", first("own_parent").over(latest_first))
        .groupBy("month_start", "own_parent", "latest_parent")
        .agg(*_sums("attendances"))
    )
    unpivoted = parent_totals.selectExpr(
        "month_start",
        "stack(2, own_parent, attendances, 0L, latest_parent, 0L, attendances)"
        " AS (parent_key, as_reported, as_restated)",
    )
    return unpivoted.groupBy("month_start", "parent_key").agg(
        *_sums("as_reported", "as_restated")
    )
