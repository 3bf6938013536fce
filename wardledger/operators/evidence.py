"""Report the values that caused a rejection, so the sender of a file knows what to fix.

Evidence consists of ``file_name``, the value ``found`` and its number of ``occurrences``. It is never truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnull,
    length,
    lit,
    when,
)

from wardledger.functions.months import is_totals_period, month_label, period_month
from wardledger.functions.text import Comparison
from wardledger.schema import FILE_HEADERS, FILE_LENGTH_LIMITS

EVIDENCE_SCHEMA = "file_name STRING, claimed_month STRING, reason STRING, found STRING, occurrences BIGINT"


def build_file_evidence(
    df: DataFrame, headers: DataFrame, rejections: DataFrame
) -> DataFrame:
    """Build evidence for files that staging rejected with a ``reason``. Each row of ``df`` counts ``weight`` times."""
    null_placeholder = array(lit(None).cast("string"))
    length_checks = {
        name: length(name) > limit for name, limit in FILE_LENGTH_LIMITS.items()
    }
    provider_violations = _value_by_reason(
        period_values=array("period"),
        period_unparsed=array("period"),
        month_mismatch=array(month_label(period_month("period"))),
        too_long=_invalid_header_names(length_checks),
    )
    any_row_violations = _value_by_reason(
        surplus_fields=when(col("has_surplus"), null_placeholder),
        totals_rows=when(is_totals_period(), null_placeholder),
    )
    violations = coalesce(
        any_row_violations, when(~is_totals_period(), provider_violations)
    )
    row_evidence = _count_violations(
        df.join(rejections, "file_name"), violations, col("weight")
    ).filter("occurrences != 0")

    header_counts = _count_violations(
        headers.join(rejections, "file_name"),
        _value_by_reason(unknown_column=col("header")),
        lit(1),
    )
    return row_evidence.union(
        header_counts.filter(
            (col("occurrences") > 1) | ~col("found").isin(*FILE_HEADERS.values())
        )
    )


def build_batch_evidence(
    staged: DataFrame, rejections: DataFrame, compare: Comparison
) -> DataFrame:
    """Build evidence for batches that the merge rejected with a ``reason``. ``staged`` must include ``file_name``."""
    violations = _value_by_reason(
        month_values=array("report_month"),
        bad_month=array("report_month"),
        repeated_codes=array(compare("org_code")),
        bad_rows=_invalid_header_names(
            {name: isnull(name) for name in ("org_code", "org_name")}
        ),
    )
    evidence = _count_violations(
        staged.join(rejections, "file_name"), violations, lit(1)
    )
    return evidence.filter("reason != 'repeated_codes' OR occurrences > 1")


def with_evidence(rejections: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return one row per rejection and value found. A rejection without evidence gets one row with a null ``found``."""
    placeholders = rejections.selectExpr(
        "file_name", "reason", "string(NULL) AS found", "0L AS occurrences"
    )
    without_evidence = placeholders.join(
        evidence.select("file_name").distinct(), "file_name", "left_anti"
    )
    return evidence.unionByName(without_evidence).join(
        rejections.drop("reason"), "file_name"
    )


def _value_by_reason(**values: Column) -> Column:
    return coalesce(
        *(when(col("reason") == reason, value) for reason, value in values.items())
    )


def _invalid_header_names(checks: dict[str, Column]) -> Column:
    return array_compact(
        array(
            *(
                when(is_invalid, FILE_HEADERS[name])
                for name, is_invalid in checks.items()
            )
        )
    )


def _count_violations(df: DataFrame, violations: Column, weight: Column) -> DataFrame:
    exploded = df.select(
        "file_name",
        "reason",
        weight.alias("weight"),
        explode(violations).alias("found"),
    )
    return exploded.groupBy("file_name", "reason", "found").agg(
        F.sum("weight").alias("occurrences")
    )
