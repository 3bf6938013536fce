"""Column expressions for parsing and summing the string measures of a monthly return.

A valid *count* consists only of ASCII digits. A plain cast would also accept
padded and signed values, and is several times slower on the values it rejects.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr, size, try_divide

from wardledger.functions.text import ColumnOrName
from wardledger.schema import (
    ADMISSION_COLUMNS,
    ATTENDANCE_COLUMNS,
    BREACH_COLUMNS,
    MEASURES,
)

MAX_COUNT_DIGITS = 9


def _parse_count_sql(column: str, digits: int | str = MAX_COUNT_DIGITS) -> str:
    # Most values are '0'. The flat CASE keeps the generated code for a full row of measures small enough
    # for the JVM to JIT-compile, which makes it three times as fast as the same check written with AND and OR.
    return (
        f"CASE WHEN `{column}` = '0' THEN 0L WHEN octet_length(`{column}`) > {digits} THEN NULL"
        f" WHEN trim(LEADING '0123456789' FROM `{column}`) = '' THEN try_cast(`{column}` AS BIGINT) END"
    )


def count_value(column: str, digits: int | str = MAX_COUNT_DIGITS) -> Column:
    """Parse the column as a count, or null if invalid. ``digits`` is the maximum length, as an int or column name."""
    return expr(_parse_count_sql(column, digits))


def sum_counts(columns: Iterable[str]) -> Column:
    """Sum the counts across the given columns, treating null and invalid values as 0."""
    return expr(
        " + ".join(f"coalesce({_parse_count_sql(name)}, 0L)" for name in columns)
    )


def cast_measures() -> list[Column]:
    """Parse all measure columns as counts, keeping their names."""
    return [count_value(name).alias(name) for name in MEASURES]


def all_measures_valid() -> Column:
    """Return whether every measure in the row is a valid count; never null."""
    return expr(
        " AND ".join(f"{_parse_count_sql(name)} IS NOT NULL" for name in MEASURES)
    )


def count_non_null_measures() -> Column:
    """Count the non-null measures in the row. Works on both string and numeric measures."""
    return size(array_compact(array(*MEASURES)))


def attendances() -> Column:
    """Sum booked and unbooked attendances across all department types."""
    return sum_counts(ATTENDANCE_COLUMNS)


def department_attendances(department: str) -> Column:
    """Sum booked and unbooked attendances for one department type."""
    return sum_counts([f"att_{department}", f"att_booked_{department}"])


def breaches() -> Column:
    """Sum the attendances that lasted over four hours."""
    return sum_counts(BREACH_COLUMNS)


def total_admissions() -> Column:
    """Sum admissions across all department types."""
    return sum_counts(ADMISSION_COLUMNS)


def performance(
    breaches_col: ColumnOrName = "breaches",
    attendances_col: ColumnOrName = "attendances",
) -> Column:
    """Return the unclamped fraction of attendances completed within four hours, or null with no attendances."""
    return 1 - try_divide(breaches_col, attendances_col)
