"""Month arithmetic and parsing of file names, labels and periods. A month is represented by its first day."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    contains,
    date_format,
    equal_null,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rlike,
    substring,
    try_to_date,
    upper,
    when,
    year,
)

from wardledger.functions.text import ColumnOrName, strip_whitespace

_YEAR_PATTERN = "(?:19|2[0-9])[0-9]{2}"
_MONTH_LABEL_PATTERN = f"{_YEAR_PATTERN}-(?:0[1-9]|1[0-2])"


def file_stem(file_name: ColumnOrName) -> Column:
    """Strip the last extension from a file name: ``2025-05.csv`` becomes ``2025-05``."""
    return regexp_replace(file_name, r"\.[^.]*\z", "")


def parse_month_prefix(text: ColumnOrName) -> Column:
    """Parse the month from a string that is known to start with ``YYYY-MM``."""
    return substring(text, 1, 7).try_cast("date")


def label_month(label: ColumnOrName) -> Column:
    """Parse a label that is exactly ``YYYY-MM``, in the years 1900 to 2999; otherwise return null."""
    return when(
        rlike(label, lit(rf"\A{_MONTH_LABEL_PATTERN}\z")), parse_month_prefix(label)
    )


def is_month_file(file_name: ColumnOrName) -> Column:
    """Return whether the file name matches ``YYYY-MM.csv`` exactly."""
    return rlike(file_name, lit(rf"\A{_MONTH_LABEL_PATTERN}\.csv\z"))


def file_month(file_name: ColumnOrName) -> Column:
    """Parse the month from a ``YYYY-MM.csv`` file name; return null for any other name."""
    return when(is_month_file(file_name), parse_month_prefix(file_name))


def period_month(period: ColumnOrName) -> Column:
    """The month that a period such as ``EDRet-MAY-2025`` names; otherwise null.

    The prefix is not checked. The rest must be a full English month name, in any case, and a year.
    """
    month_and_year = regexp_extract(
        period, rf"\A[^-]*-([A-Za-z]+-{_YEAR_PATTERN})\z", 1
    )
    return try_to_date(nullif(month_and_year, lit("")), "MMMM-yyyy")


def is_totals_period(period: ColumnOrName = "period") -> Column:
    """Return whether the period identifies the file's totals row; never null."""
    # Provider periods contain a hyphen, so nearly every row short-circuits before any string normalization.
    is_total = equal_null(upper(strip_whitespace(period)), lit("TOTAL"))
    return ~contains(period, lit("-")) & is_total


def month_label(month: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(month, "yyyy-MM")


def month_sequence(month: ColumnOrName) -> Column:
    """Return a sequential month number: ``year * 12 + month``."""
    return year(month) * 12 + F.month(month)


def month_gap(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the month boundaries between two dates, ignoring the day: 31 January to 1 March is 2."""
    return month_sequence(end_date) - month_sequence(start_date)


def month_attributes(month: ColumnOrName) -> list[Column]:
    """Return the attribute columns of the month dimension."""
    return [
        month_sequence(month).alias("month_sequence"),
        year(month).alias("calendar_year"),
        F.month(month).alias("month_number"),
        date_format(month, "MMMM").alias("month_name"),
    ]
