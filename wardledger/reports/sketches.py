"""Approximate reports based on fixed-size sketches, which can be merged without rescanning the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
    year,
)

from wardledger.functions.measures import attendances, breaches, performance
from wardledger.functions.text import folded
from wardledger.operators.returns import (
    filter_rows_with_code_and_month,
    drop_totals,
    get_provider_returns,
)
from wardledger.reports.activity import grain_label
from wardledger.session import checkpointed

# A sketch has 2**14 buckets, for a standard error below 1%.
SKETCH_LG_K = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_provider_sketches(rows: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of provider codes per month and normalized parent."""
    # Hash the codes first because the sketch would ignore empty strings.
    code_sketch = hll_sketch_agg(xxhash64("org_code"), SKETCH_LG_K).alias("codes")
    return (
        filter_rows_with_code_and_month(rows)
        .groupBy("month_start", folded("parent_org").alias("parent_key"))
        .agg(count("*").alias("row_count"), code_sketch)
    )


def estimate_distinct_providers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct codes by year and parent, with subtotals, from the output of ``build_provider_sketches``."""
    aggregations = [
        F.sum("row_count").alias("row_count"),
        hll_union_agg("codes").alias("codes"),
    ]
    return (
        sketches.groupBy(year("month_start").alias("calendar_year"), "parent_key")
        .agg(*aggregations)
        .cube("calendar_year", "parent_key")
        .agg(grain_label("year", "parent"), *aggregations)
        .withColumn("provider_estimate", hll_sketch_estimate("codes"))
        .select(
            "grain", "calendar_year", "parent_key", "row_count", "provider_estimate"
        )
    )


def estimate_performance_quantiles(
    rows: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate monthly percentiles of four-hour performance across active providers."""
    active = get_provider_returns(
        rows, attendances=attendances(), breaches=breaches()
    ).filter("attendances > 0")
    fractions = [percentile / 100 for percentile in percentiles]
    per_month = active.groupBy("month_start").agg(
        count("*").alias("return_count"),
        lit(list(percentiles)).alias("percentile"),
        percentile_approx(performance(), fractions, QUANTILE_ACCURACY).alias(
            "performance"
        ),
    )
    return per_month.select(
        "month_start", "return_count", inline(arrays_zip("percentile", "performance"))
    ).select("month_start", "percentile", "return_count", "performance")


def find_heavy_hitter_parents(rows: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find normalized parents that account for at least ``min_percent`` of provider rows with a non-null parent.

    Counts are partially aggregated within each task, so the exact result costs one scan, as a sketch would.
    """
    rows_with_parent = drop_totals(rows).filter("parent_org IS NOT NULL")
    parent_counts = checkpointed(
        rows_with_parent.groupBy(folded("parent_org").alias("parent_key")).agg(
            count("*").alias("row_estimate")
        )
    )
    return parent_counts.withColumn(
        "total_rows", parent_counts.agg(F.sum("row_estimate")).scalar()
    ).filter(col("row_estimate") * 100 >= col("total_rows") * min_percent)


def estimate_file_overlaps(rows: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of provider codes for every pair of files.

    The rows are aggregated into one theta sketch per file, and only those sketches are paired.
    """
    sketches = checkpointed(
        drop_totals(rows)
        .filter("org_code IS NOT NULL")
        .groupBy("file_name")
        .agg(theta_sketch_agg(xxhash64("org_code"), SKETCH_LG_K).alias("codes"))
    )
    preceding_window = Window.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_pairs = sketches.select(
        col("file_name").alias("later_file"),
        collect_list("file_name").over(preceding_window).alias("earlier_files"),
    ).select("later_file", explode("earlier_files").alias("earlier_file"))
    union_estimate = theta_sketch_estimate(
        theta_union("earlier_codes", "later_codes", SKETCH_LG_K)
    )
    intersection_estimate = theta_sketch_estimate(
        theta_intersection("earlier_codes", "later_codes")
    )
    return (
        file_pairs.join(sketches.toDF("earlier_file", "earlier_codes"), "earlier_file")
        .join(sketches.toDF("later_file", "later_codes"), "later_file")
        .withColumn("union_estimate", union_estimate)
        .withColumn("shared_estimate", least(intersection_estimate, "union_estimate"))
        .select("earlier_file", "later_file", "union_estimate", "shared_estimate")
    )
