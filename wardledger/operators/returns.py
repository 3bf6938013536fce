"""Stage rows from the monthly files and deduplicate them to one return per provider and month."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from wardledger.functions.months import (
    file_month,
    is_month_file,
    is_totals_period,
    parse_month_prefix,
    month_label,
    period_month,
)
from wardledger.operators.calendar import list_months
from wardledger.operators.groups import lowest_id_in_group
from wardledger.schema import PROVIDER_COLUMNS


def drop_totals(rows: DataFrame) -> DataFrame:
    """Drop totals rows regardless of their position in the file. Rows without a period are kept."""
    return rows.filter(~is_totals_period())


def stamp_report_month(rows: DataFrame) -> DataFrame:
    """Add a ``report_month`` label parsed from ``period``, leaving ``period`` unchanged."""
    return rows.withColumn("report_month", month_label(period_month("period")))


def select_provider_columns(staged: DataFrame) -> DataFrame:
    """Select the code, parent and name of every staged row, without deduplicating."""
    return staged.select(*PROVIDER_COLUMNS)


def filter_rows_with_code_and_month(rows: DataFrame) -> DataFrame:
    """Keep provider rows with a non-null code and a month in the file name, and add it as ``month_start``."""
    valid_rows = drop_totals(rows).filter(
        isnotnull("org_code") & is_month_file("file_name")
    )
    return valid_rows.withColumn("month_start", parse_month_prefix("file_name"))


def get_provider_returns(
    rows: DataFrame, *columns: str, **derived_columns: Column
) -> DataFrame:
    """Deduplicate to one *return* per ``org_code`` and ``month_start``: the code's first row in that month's file.

    Only the requested and derived columns are kept. They are computed before the shuffle, so it moves
    a few numeric values instead of the string measures. Each code has at most one return per month, so
    windows partitioned by code stay small no matter how many duplicates the files contain.
    """
    projected = filter_rows_with_code_and_month(rows).select(
        "org_code",
        "month_start",
        "row_id",
        *columns,
        *(expr.alias(name) for name, expr in derived_columns.items())
    )
    return lowest_id_in_group(projected, ["org_code", "month_start"], "row_id").drop(
        "row_id"
    )


def list_return_months(rows: DataFrame) -> list[date]:
    """List the months that have returns, in ascending order."""
    periods = (
        rows.filter("org_code IS NOT NULL").select("file_name", "period").distinct()
    )
    return list_months(
        drop_totals(periods).select(file_month("file_name").alias("month_start"))
    )
