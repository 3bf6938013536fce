"""Apply late-arriving corrections. Each is a full-row upsert keyed by month and exact code, and the latest wins.

Revisions are ordered by ``revised_at`` (nulls are oldest), then by ``revision_id``. This ordering depends
only on message content, so duplicate or out-of-order delivery never changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, isnotnull

from wardledger.functions.measures import attendances, breaches, cast_measures
from wardledger.functions.months import label_month
from wardledger.functions.text import first_match, folded
from wardledger.operators.groups import first_in_group, join_null_safe, salt_column
from wardledger.operators.returns import get_provider_returns
from wardledger.operators.versions import group_spans_by_code, version_as_of
from wardledger.schema import MEASURES

RETURN_KEY = ["org_code", "month_start"]
FIGURE_COLUMNS = [
    "month_start",
    "org_code",
    "origin",
    "revision_id",
    "revised_at",
    "parent_org",
    "org_name",
]

_REVISION_ORDER = "struct(revised_at, revision_id)"


def is_valid_revision() -> Column:
    """Check that a revision has a non-null code and a parseable report month."""
    return isnotnull("org_code") & isnotnull(label_month("report_month"))


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Keep valid revisions and add their ``month_start``."""
    return revisions.filter(is_valid_revision()).withColumn(
        "month_start", label_month("report_month")
    )


def get_latest_revisions(revisions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest valid revision for each code and month, with the given columns."""
    projected = filter_valid_revisions(revisions).select(
        *RETURN_KEY, "revised_at", "revision_id", *columns
    )
    return first_in_group(
        projected, RETURN_KEY, desc_nulls_last("revised_at"), desc("revision_id")
    )


def build_original_figures(rows: DataFrame) -> DataFrame:
    """Build the original monthly returns with typed measures, in the schema that revisions are merged into."""
    returns = get_provider_returns(
        rows,
        "parent_org",
        "org_name",
        **dict(zip(MEASURES, cast_measures(), strict=True)),
    )
    return returns.selectExpr(
        "*",
        "'original' AS origin",
        "CAST(NULL AS BIGINT) AS revision_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS revised_at",
    ).select(*FIGURE_COLUMNS, *MEASURES)


def build_figure_updates(figures: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the upserts for ``figures``: the latest revision per key, if newer than any stored revision."""
    latest_revisions = get_latest_revisions(
        revisions, "parent_org", "org_name", *cast_measures()
    )
    stored = figures.selectExpr(
        *RETURN_KEY, "origin AS stored_origin", f"{_REVISION_ORDER} AS stored"
    )
    return (
        latest_revisions.join(stored, RETURN_KEY, "left")
        .filter(f"stored.revision_id IS NULL OR {_REVISION_ORDER} > stored")
        .withColumn(
            "origin",
            first_match({"revised": "stored_origin != 'inserted'"}, "inserted"),
        )
        .select(*FIGURE_COLUMNS, *MEASURES)
    )


def compute_monthly_impact(rows: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute totals before and after applying the latest revisions, for each month that has returns."""
    returns = get_provider_returns(
        rows, first_attendances=attendances(), first_breaches=breaches()
    )
    latest_revisions = get_latest_revisions(
        revisions, attendances().alias("attendances"), breaches().alias("breaches")
    )
    totals = (
        returns.join(latest_revisions, RETURN_KEY, "full")
        .groupBy("month_start")
        .agg(
            expr("sum(first_attendances) AS first_attendances"),
            expr("sum(first_breaches) AS first_breaches"),
            expr("sum(coalesce(attendances, first_attendances)) AS final_attendances"),
            expr("sum(coalesce(breaches, first_breaches)) AS final_breaches"),
            expr(
                "count_if(attendances IS NOT NULL AND first_attendances IS NOT NULL) AS replaced_rows"
            ),
            expr("count_if(first_attendances IS NULL) AS added_rows"),
        )
    )
    return totals.filter("first_attendances IS NOT NULL")


def lookup_revision_versions(revisions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return each distinct revision with the provider version as of its month, or the reason none matched.

    The lookup runs once per code, month and salt, regardless of how many revisions a code has.
    """
    messages = revisions.select("revision_id", "report_month", "org_code").distinct()
    key_columns = {
        "code_key": folded("org_code"),
        "month_start": label_month("report_month"),
        "salt": salt_column(revisions, "revision_id"),
    }
    messages = messages.withColumns(key_columns)
    distinct_keys = messages.select(*key_columns).distinct()
    lookup = distinct_keys.join(
        group_spans_by_code(dimension, "org_name", "parent_org"), "code_key", "left"
    ).select(
        *key_columns,
        isnotnull("spans").alias("is_known"),
        version_as_of("month_start").alias("version"),
    )
    failures = {
        "bad_month": "month_start IS NULL",
        "unknown_code": "NOT is_known",
        "no_version": "version IS NULL",
    }
    return join_null_safe(messages, lookup, list(key_columns)).select(
        "revision_id",
        "report_month",
        "org_code",
        first_match(failures, "matched").alias("outcome"),
        "version.provider_key",
        col("version.org_name").alias("version_name"),
        col("version.parent_org").alias("version_parent"),
    )
