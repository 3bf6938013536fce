"""Helpers for the month dimension and the load calendar."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    greatest,
    lit,
    nullifzero,
    try_element_at,
)

from wardledger.functions.months import month_attributes, month_sequence
from wardledger.functions.text import ColumnOrName

# A provider expires this many calendar months after it was last seen, which allows for one missed month.
EXPIRY_GAP_MONTHS = 2


def build_missing_month_rows(dim_date: DataFrame, df: DataFrame) -> DataFrame:
    """Build a dimension row for each ``month_start`` in ``df`` missing from ``dim_date``. Gaps are not filled."""
    missing_months = (
        df.select("month_start")
        .dropna()
        .distinct()
        .join(dim_date, "month_start", "left_anti")
    )
    return missing_months.select("month_start", *month_attributes("month_start"))


def list_months(df: DataFrame) -> list[date]:
    """Collect the distinct ``month_start`` values in ascending order. The month label format allows at most 13,200."""
    return sorted(
        row.month_start
        for row in df.select("month_start").dropna().distinct().collect()
    )


def date_array(dates: Sequence[date]) -> Column:
    """Return ``dates`` as an array literal."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"CAST(array({literals}) AS ARRAY<DATE>)")


def month_position(months: Sequence[date], month_col: str = "month_start") -> Column:
    """Return the 1-based position of the row's month in ``months``, or 0 if it is not found."""
    return array_position(date_array(months), col(month_col)).cast("int")


def following_month(months: Sequence[date], month_col: str = "month_start") -> Column:
    """Return the entry in ``months`` that follows the row's month, or null for the last one."""
    return get(date_array(months), month_position(months, month_col))


def calendar_month_window(per: str) -> WindowSpec:
    """Return a window partitioned by ``per`` whose range frames are measured in calendar months, not rows."""
    return Window.partitionBy(per).orderBy(month_sequence("month_start"))


def lag_months(column: ColumnOrName, months: int, per: str) -> Column:
    """Return the value for the same key exactly ``months`` calendar months earlier, or null if there is no such row."""
    return F.max(column).over(calendar_month_window(per).rangeBetween(-months, -months))


@dataclass(frozen=True)
class LoadCalendar:
    """Maps 1-based load numbers to months. Months must be non-decreasing but may repeat or have gaps.

    Absence is measured in calendar months but only detected when a load runs. Both can be derived from this
    mapping, so multiple loads can be processed in a single batch rather than sequentially.
    """

    months: Sequence[date]
    expiry_gap: int = EXPIRY_GAP_MONTHS

    def __post_init__(self):
        if list(self.months) != sorted(self.months):
            raise ValueError("Loads must be in month order.")
        if self.expiry_gap < 1:
            raise ValueError("The expiry gap must be at least one month.")

    def month_of(self, load_no: ColumnOrName) -> Column:
        """Return the month of a load, or null for load 0, which represents previously stored data."""
        return try_element_at(date_array(self.months), nullifzero(load_no))

    def expiring_load(self, last_seen: ColumnOrName) -> Column:
        """Return the first load that expires a code absent since ``last_seen``, or null if no load is late enough."""
        cutoffs = [
            month.year * 12 + month.month - self.expiry_gap for month in self.months
        ]
        if not cutoffs:
            return lit(None).cast("int")
        load_numbers = (
            bisect_left(cutoffs, month_seq) + 1
            for month_seq in range(cutoffs[0], cutoffs[-1] + 1)
        )
        load_by_last_seen = expr(f"array({', '.join(map(str, load_numbers))})")
        return get(
            load_by_last_seen, greatest(month_sequence(last_seen) - cutoffs[0], lit(0))
        )
