"""Query and repair a provider dimension, including one corrupted by replays or late-arriving loads.

Spans may be invalid and a code may have many versions. Versions are pre-aggregated to one row per code and
date before any window function runs, so window partition size is bounded by the number of dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    equal_null,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    nullif,
    struct,
    trunc,
    unix_date,
    when,
)

from wardledger.functions.months import month_gap
from wardledger.functions.text import Comparison, text_differs, first_match, folded
from wardledger.operators.calendar import date_array
from wardledger.operators.groups import (
    first_in_group,
    salt_column,
    with_group_totals,
    with_previous_row,
)
from wardledger.schema import OPEN_END_DATE, PROVIDER_COLUMNS


def _with_code_key(dimension: DataFrame) -> DataFrame:
    return dimension.withColumn("code_key", folded("org_code"))


def count_by_last_seen_month(dimension: DataFrame) -> DataFrame:
    """Count versions by ``last_seen_month``, including closed versions."""
    return dimension.groupBy("last_seen_month").agg(count("*").alias("version_count"))


def describe_current_versions(
    dimension: DataFrame, latest_month: date | None
) -> DataFrame:
    """Return each current version with its code's version count, earliest start date and months absent."""
    with_history = with_group_totals(
        _with_code_key(dimension),
        ["code_key"],
        spread_by="provider_key",
        version_count=(F.sum, lit(1)),
        first_valid_from=(F.min, "valid_from"),
    )
    months_absent = month_gap("last_seen_month", lit(latest_month).cast("date"))
    return with_history.filter("is_current").select(
        "provider_key",
        *PROVIDER_COLUMNS,
        "valid_from",
        "version_count",
        "first_valid_from",
        months_absent.alias("months_absent"),
        equal_null(months_absent > 0, lit(True)).alias("in_grace"),
    )


def build_change_log(dimension: DataFrame) -> DataFrame:
    """Return each version that has a predecessor, with attribute change flags and the gap in months between them."""
    with_previous = with_previous_row(
        _with_code_key(dimension),
        ["code_key"],
        "provider_key",
        "org_name",
        "parent_org",
        "valid_to",
    )
    return with_previous.filter("previous IS NOT NULL").select(
        "provider_key",
        col("previous.provider_key").alias("previous_key"),
        "org_code",
        "valid_from",
        "reason_status",
        text_differs("org_name", "previous.org_name", folded).alias("name_changed"),
        text_differs("parent_org", "previous.parent_org", folded).alias(
            "parent_changed"
        ),
        month_gap("previous.valid_to", "valid_from").alias("gap_months"),
    )


def _find_overlapping_versions(dimension: DataFrame) -> DataFrame:
    """Find overlapping versions of the same code, using a sweep line instead of pairwise comparison."""
    spans = _with_code_key(dimension.filter("valid_from < valid_to"))
    spans = spans.withColumn("salt", salt_column(spans, "provider_key"))
    salted_key = ["code_key", "valid_from", "salt"]
    sweep_window = Window.partitionBy("code_key").orderBy("valid_from", "salt")
    overlap_groups = (
        spans.groupBy(salted_key)
        .agg(count("*").alias("starting"), F.max("valid_to").alias("last_end"))
        .select(
            "*",
            F.max("last_end")
            .over(sweep_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("earlier_end"),
            lead("valid_from").over(sweep_window).alias("next_start"),
        )
        .withColumn("starts_inside", expr("starting > 1 OR earlier_end > valid_from"))
        .filter("starts_inside OR next_start < last_end")
    )
    return spans.join(overlap_groups, salted_key).filter(
        "starts_inside OR next_start < valid_to"
    )


def find_span_violations(dimension: DataFrame) -> DataFrame:
    """Return one row per version and violation: ``empty``, ``reversed``, ``overlap`` or a wrong current ``flag``."""
    row_checks = array(
        first_match(
            {"empty": "valid_to = valid_from", "reversed": "valid_to < valid_from"}
        ),
        first_match(
            {"flag": col("is_current") != (col("valid_to") == lit(OPEN_END_DATE))}
        ),
    )

    def select_violations(versions: DataFrame, problem: Column) -> DataFrame:
        return versions.select(
            "provider_key",
            problem.alias("problem"),
            "org_code",
            "valid_from",
            "valid_to",
        )

    row_violations = select_violations(dimension, explode(row_checks)).filter(
        "problem IS NOT NULL"
    )
    return row_violations.unionByName(
        select_violations(_find_overlapping_versions(dimension), lit("overlap"))
    )


def repair_spans(dimension: DataFrame, compare: Comparison = folded) -> DataFrame:
    """Fix reversed spans, overlaps and incorrect current flags, preserving all versions and date coverage.

    A span becomes empty if it is reversed or contained in a later-ending span of the same code. Among identical
    spans, the highest key is kept. Remaining spans are truncated to end no later than the next begins. A code with
    an open version therefore keeps exactly one, and valid histories are returned unchanged.
    """
    spans = dimension.withColumns(
        {
            "code_key": compare("org_code"),
            "salt": salt_column(dimension, "provider_key"),
        }
    )
    salted_key = ["code_key", "valid_from", "salt"]
    code_window = Window.partitionBy("code_key")
    start_day = unix_date("valid_from")
    later_spans = code_window.orderBy(start_day.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    retained_spans = (
        spans.filter("valid_from < valid_to")
        .groupBy(salted_key)
        .agg(F.max(struct("valid_to", "valid_from", "provider_key")).alias("longest"))
        .withColumn(
            "furthest_so_far", F.max("longest").over(code_window.orderBy(start_day))
        )
        .filter("longest = furthest_so_far")
        .select(
            *salted_key,
            expr("longest.provider_key AS kept_key"),
            F.min("valid_from").over(later_spans).alias("next_start"),
        )
    )
    return (
        spans.join(retained_spans, salted_key, "left")
        .withColumn(
            "valid_to",
            expr(
                "IF(provider_key = kept_key, least(valid_to, next_start), valid_from)"
            ),
        )
        .withColumn("is_current", col("valid_to") == lit(OPEN_END_DATE))
        .select(dimension.columns)
    )


def get_referenced_months(dimension: DataFrame) -> DataFrame:
    """Return a ``month_start`` row for each version's start, end and last-seen date."""
    dates = array(
        "valid_from", nullif("valid_to", lit(OPEN_END_DATE)), "last_seen_month"
    )
    return dimension.select(explode(dates).alias("day")).select(
        trunc("day", "month").alias("month_start")
    )


def group_spans_by_code(
    dimension: DataFrame, *attributes: str, compare: Comparison = folded
) -> DataFrame:
    """Collect a ``spans`` array per ``code_key``, keeping the highest ``provider_key`` among duplicate spans."""
    span_columns = ["provider_key", "valid_from", "valid_to", *attributes]
    distinct_spans = first_in_group(
        dimension.select(compare("org_code").alias("code_key"), *span_columns),
        ["code_key", "valid_from", "valid_to"],
        desc("provider_key"),
    )
    return distinct_spans.groupBy("code_key").agg(
        collect_list(struct(*span_columns)).alias("spans")
    )


def version_as_of(date_column: str) -> Column:
    """Return the element of ``spans`` valid as of ``date_column``. If spans overlap, use the highest key."""
    return expr(
        f"array_max(filter(spans, s -> s.valid_from <= `{date_column}` AND `{date_column}` < s.valid_to))"
    )


def count_providers_per_parent(
    dimension: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Count active providers and newly opened versions per parent for each of the given months."""
    active_versions = (
        group_spans_by_code(
            dimension.withColumn("parent_key", folded("parent_org")), "parent_key"
        )
        .select("spans", explode(date_array(months)).alias("month_start"))
        .select("month_start", inline(array(version_as_of("month_start"))))
        .filter("provider_key IS NOT NULL")
    )
    return active_versions.groupBy("month_start", "parent_key").agg(
        count("*").alias("provider_count"),
        expr("count_if(valid_from = month_start) AS opened_count"),
    )


def roll_back_month(
    dimension: DataFrame, month: date, previous_month: date | None
) -> DataFrame:
    """Roll back the latest month's load, returning an empty dimension if it was the only one.

    The prior value of ``last_seen_month`` is not stored, so it falls back to ``previous_month``.
    """
    if previous_month is None:
        return dimension.limit(0)
    should_reopen = col("valid_to") == lit(month)
    return dimension.filter(col("valid_from") < lit(month)).withColumns(
        {
            "valid_to": when(should_reopen, lit(OPEN_END_DATE)).otherwise(
                col("valid_to")
            ),
            "is_current": should_reopen | col("is_current"),
            "last_seen_month": least("last_seen_month", lit(previous_month)),
        }
    )
