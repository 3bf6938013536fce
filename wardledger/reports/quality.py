"""Data quality reports on the periods and measures in the monthly files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    expr,
    lead,
    lit,
    median,
    nvl2,
    when,
)

from wardledger.functions.measures import (
    MAX_COUNT_DIGITS,
    all_measures_valid,
    attendances,
    count_value,
)
from wardledger.functions.months import (
    file_month,
    is_totals_period,
    month_label,
    period_month,
)
from wardledger.operators.calendar import following_month
from wardledger.operators.returns import (
    drop_totals,
    get_provider_returns,
    list_return_months,
)
from wardledger.schema import ATTENDANCE_COLUMNS, MEASURES

# A totals row sums a whole file, so its values may have more digits than a provider's.
TOTAL_DIGITS = 18


def _unpivot_measures(**templates: str) -> Column:
    """Unpivot a wide row into one row per ``measure``. In each template, ``{}`` is replaced by the measure name."""
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{name}'",
                *(template.replace("{}", name) for template in templates.values()),
            ]
        )
        for name in MEASURES
    )
    return expr(
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, {', '.join(templates)})"
    )


def count_periods(rows: DataFrame) -> DataFrame:
    """Count rows by file and raw period, with the parsed month and whether it matches the file's month."""
    month = period_month("period")
    return (
        rows.groupBy("file_name", "period")
        .agg(count("*").alias("row_count"))
        .select(
            "*",
            is_totals_period().alias("is_total"),
            month_label(month).alias("report_month"),
            equal_null(month == file_month("file_name"), lit(True)).alias(
                "matches_file"
            ),
        )
    )


def reconcile_totals(rows: DataFrame) -> DataFrame:
    """Reconcile the first totals row against the sum of the provider rows, per file and measure."""
    # All provider rows in a file share a null totals_id, so one aggregation yields both detail sums and stated totals.
    with_totals_id = rows.withColumn(
        "totals_id", when(is_totals_period(), col("row_id"))
    )
    typed = with_totals_id.withColumn(
        "digits", nvl2("totals_id", lit(TOTAL_DIGITS), lit(MAX_COUNT_DIGITS))
    ).select(
        "file_name",
        "totals_id",
        *(count_value(name, "digits").alias(name) for name in MEASURES),
    )
    sums = typed.groupBy("file_name", "totals_id").agg(
        count("*").alias("row_count"),
        *(
            expr(f"struct(sum({name}) AS total, count({name}) AS usable) AS {name}")
            for name in MEASURES
        ),
    )
    return (
        sums.select(
            "file_name",
            "totals_id",
            _unpivot_measures(total="{}.total", unusable="row_count - {}.usable"),
        )
        .groupBy("file_name", "measure")
        .agg(
            expr(
                "coalesce(sum(total) FILTER (WHERE totals_id IS NULL), 0) AS detail_sum"
            ),
            expr(
                "coalesce(sum(unusable) FILTER (WHERE totals_id IS NULL), 0) AS unusable_rows"
            ),
            expr("min_by(total, totals_id) AS stated_total"),
        )
        .withColumn("difference", expr("stated_total - detail_sum"))
    )


def profile_measures(rows: DataFrame) -> DataFrame:
    """Count null, valid and invalid values per file and measure, and report the most frequent invalid value."""
    values = drop_totals(rows).select("file_name", _unpivot_measures(value="{}"))
    typed = values.select("*", count_value("value").alias("number"))
    partial_stats = typed.groupBy(
        "file_name", "measure", expr("IF(number IS NULL, value, NULL) AS other")
    ).agg(
        expr("count(*) AS occurrences"),
        expr("count(number) AS counts"),
        expr("count_if(number = 0) AS zeros"),
        expr("max(number) AS highest"),
        expr("sum(number) AS total"),
    )
    return partial_stats.groupBy("file_name", "measure").agg(
        expr("sum(IF(other IS NULL, occurrences - counts, 0)) AS null_values"),
        expr("sum(counts) AS count_values"),
        expr("sum(IF(other IS NULL, 0, occurrences)) AS other_values"),
        expr("sum(zeros) AS zero_values"),
        expr("max(highest) AS max_count"),
        expr("try_divide(sum(total), sum(counts)) AS mean_count"),
        expr(
            "min_by(other, struct(-occurrences, other)) FILTER (WHERE other IS NOT NULL) AS commonest_other"
        ),
    )


def find_invalid_breach_counts(rows: DataFrame) -> DataFrame:
    """Find the returns and department types where four-hour breaches exceed attendances."""
    dept_types = [name.removeprefix("att_") for name in ATTENDANCE_COLUMNS]
    counts = {
        f"{prefix}_{dept}": count_value(f"{prefix}_{dept}")
        for prefix in ("att", "over4h")
        for dept in dept_types
    }
    stack_args = ", ".join(
        f"'{dept}', att_{dept}, over4h_{dept}" for dept in dept_types
    )
    return (
        get_provider_returns(rows, **counts)
        .selectExpr(
            "month_start",
            "org_code",
            f"stack({len(dept_types)}, {stack_args}) AS (kind, attended, over_four_hours)",
        )
        .filter("over_four_hours > attended")
    )


def coverage_by_parent(rows: DataFrame) -> DataFrame:
    """Count how many of a parent's providers in one month reported in the next, and how many did so in full."""
    provider_window = Window.partitionBy("org_code").orderBy("month_start")
    expected_returns = get_provider_returns(
        rows, "parent_org", is_complete=all_measures_valid()
    ).select(
        following_month(list_return_months(rows)).alias("due_month"),
        "parent_org",
        lead("month_start").over(provider_window).alias("next_month"),
        lead("is_complete").over(provider_window).alias("next_is_complete"),
    )
    return (
        expected_returns.filter("due_month IS NOT NULL")
        .groupBy(col("due_month").alias("month_start"), "parent_org")
        .agg(
            expr("count(*) AS expected"),
            expr("count_if(next_month = due_month) AS reported"),
            expr("count_if(next_month = due_month AND next_is_complete) AS complete"),
        )
        .withColumn("coverage", expr("reported / expected"))
    )


def find_attendance_outliers(
    rows: DataFrame, min_returns: int = 6, mad_threshold: float = 5
) -> DataFrame:
    """Find returns more than ``mad_threshold`` median absolute deviations from their provider's median attendances."""
    provider_window = Window.partitionBy("org_code")
    abs_deviation = expr("abs(attendances - median_attendances)")
    return (
        get_provider_returns(rows, attendances=attendances())
        .withColumns(
            {
                "returns": count("*").over(provider_window),
                "median_attendances": median("attendances").over(provider_window),
            }
        )
        .withColumn("median_deviation", median(abs_deviation).over(provider_window))
        .filter(
            (col("returns") >= min_returns)
            & (abs_deviation > mad_threshold * col("median_deviation"))
        )
        .drop("returns")
    )
