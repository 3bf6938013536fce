"""Row-level load validation, used to find and quarantine invalid rows.

Both checks first shuffle only the keys to find the few codes with violations, then inspect just those codes' rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, equal_null, expr, lit, when

from wardledger.functions.months import file_month, period_month
from wardledger.functions.text import first_match, folded, too_long
from wardledger.operators.groups import join_null_safe
from wardledger.operators.returns import drop_totals
from wardledger.schema import FILE_COLUMNS, FILE_LENGTH_LIMITS
from wardledger.session import broadcast_if_small

_FILE_CODE_KEY = ["code_key", "file_name"]


def _provider_rows_with_code_key(rows: DataFrame) -> DataFrame:
    return drop_totals(rows).withColumn("code_key", folded("org_code"))


def find_grain_violations(rows: DataFrame) -> DataFrame:
    """Find normalized codes that are duplicated within a file. ``distinct_rows`` is 1 for exact duplicates."""
    keyed = _provider_rows_with_code_key(rows)
    stats = keyed.groupBy(_FILE_CODE_KEY).agg(
        count("*").alias("row_count"), F.min("row_id").alias("first_row_id")
    )
    duplicate_keys = broadcast_if_small(stats.filter("row_count > 1"))
    return (
        join_null_safe(keyed, duplicate_keys, _FILE_CODE_KEY)
        .select(*duplicate_keys.columns, *FILE_COLUMNS)
        .distinct()
        .groupBy(duplicate_keys.columns)
        .agg(count("*").alias("distinct_rows"))
        .select("file_name", "code_key", "row_count", "distinct_rows", "first_row_id")
    )


def with_quarantine_reason(rows: DataFrame) -> DataFrame:
    """Return the provider rows with ``reason`` set to the first failed rule, or null for valid rows.

    If several otherwise valid rows share a code and file, all but the first are flagged as duplicates.
    """
    failed_rule = first_match(
        {
            "wrong_period": ~equal_null(
                period_month("period") == file_month("file_name"), lit(True)
            ),
            "null_code": "org_code IS NULL",
            "null_name": "org_name IS NULL",
            "too_long": too_long(FILE_LENGTH_LIMITS),
        }
    )
    keyed = _provider_rows_with_code_key(rows)
    stats = keyed.groupBy(_FILE_CODE_KEY).agg(
        count("*").alias("row_count"),
        F.min(when(failed_rule.isNull(), col("row_id"))).alias("clean_id"),
    )
    flagged_keys = broadcast_if_small(stats.filter("row_count > 1 OR clean_id IS NULL"))
    is_quarantined = expr("row_count IS NOT NULL AND row_id IS DISTINCT FROM clean_id")
    reason = when(is_quarantined, coalesce(failed_rule, lit("repeated_code")))
    return join_null_safe(keyed, flagged_keys, _FILE_CODE_KEY, "left").select(
        *rows.columns, reason.alias("reason")
    )
