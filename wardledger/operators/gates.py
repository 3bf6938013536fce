"""Data quality checks for files before staging and for staged batches before the merge.

Each validator returns one row per file or batch, with a ``verdict`` that is either ``ok`` or the name of
the first failed check.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    when,
    xxhash64,
)

from wardledger.functions.months import (
    file_month,
    is_totals_period,
    label_month,
    period_month,
)
from wardledger.functions.text import Comparison, first_match, folded, too_long
from wardledger.schema import (
    FILE_COLUMNS,
    FILE_HEADERS,
    FILE_LENGTH_LIMITS,
    PROVIDER_COLUMNS,
    VERSION_LENGTH_LIMITS,
)

OK = "ok"
OLDER_MONTH = "older_month"
UNREADABLE = "unreadable"
CURRENT_CONFLICT = "two_current_versions"

# Staging rejection reasons in evaluation order, as predicates over the columns of ``validate_files``.
FILE_CHECKS = {
    "surplus_fields": "surplus_rows > 0",
    "no_period_column": "NOT has_period_column",
    "totals_rows": "totals_rows != 1",
    "period_values": "period_values != 1",
    "period_unparsed": "month_start IS NULL",
    "month_mismatch": "month_start IS DISTINCT FROM claimed_month",
    "unknown_column": "has_unknown_column",
    "too_long": "long_rows > 0",
}
# Checks that cannot be evaluated once a file has been parsed into columns.
_LAYOUT_CHECKS = {"surplus_fields", "no_period_column", "unknown_column"}

# Merge rejection reasons in evaluation order, as predicates over the columns of ``validate_batches``.
MONTH_CHECKS = {"month_values": "month_values != 1", "bad_month": "month_start IS NULL"}
GRAIN_CHECKS = {"repeated_codes": "repeated_codes > 0", "bad_rows": "bad_rows > 0"}

PROVIDER_LENGTH_LIMITS = {
    name: VERSION_LENGTH_LIMITS[name] for name in PROVIDER_COLUMNS
}
_MISSING_REQUIRED_VALUE = "org_code IS NULL OR org_name IS NULL"


@dataclass(frozen=True)
class Batch:
    """A full provider snapshot submitted for loading: a file, a numbered load or the staging table's contents.

    When available, ``digest`` is a checksum of the provider rows and ``modified`` distinguishes deliveries.
    """

    source: str | int
    month: date | None
    row_count: int
    verdict: str
    digest: str | None = field(default=None, compare=False)
    modified: int | None = field(default=None, compare=False)

    @property
    def ok(self) -> bool:
        return self.verdict == OK

    @property
    def label(self) -> str | None:
        """The month as ``YYYY-MM``."""
        return self.month and f"{self.month:%Y-%m}"


def rows_digest(weight: Column | int = 1) -> Column:
    """Return an aggregate checksum of the file columns that is independent of row order."""
    return F.sum(
        xxhash64(*(coalesce(name, lit("")) for name in FILE_COLUMNS)).cast(
            "decimal(20)"
        )
        * weight
    )


def _profile_headers(headers: DataFrame) -> DataFrame:
    known_names = array_intersect("header", lit(list(FILE_HEADERS.values())))
    return headers.select(
        "file_name",
        array_contains("header", FILE_HEADERS["period"]).alias("has_period_column"),
        # array_intersect deduplicates, so a duplicate header name counts as unknown.
        (size(known_names) < size("header")).alias("has_unknown_column"),
    )


def _period_aggregates() -> list[Column]:
    """Return the aggregates that roll up a file's per-period statistics for the content checks."""
    return [
        expr("sum(IF(is_total, row_count, 0)) AS totals_rows"),
        expr("count_if(NOT is_total) AS period_values"),
        expr("sum(IF(NOT is_total, long_rows, 0)) AS long_rows"),
        F.max(period_month("period")).alias("month_start"),
        file_month("file_name").alias("claimed_month"),
    ]


def validate_files(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate each file for staging in a single scan. Duplicate codes pass here and are caught before the merge.

    If ``df`` has a ``weight`` column, each row counts that many times.
    """
    weight = col("weight") if "weight" in df.columns else lit(1)
    period_stats = df.groupBy("file_name", "period").agg(
        is_totals_period().alias("is_total"),
        F.sum(weight).alias("row_count"),
        F.sum(weight * too_long(FILE_LENGTH_LIMITS).cast("int")).alias("long_rows"),
        F.sum(weight * col("has_surplus").cast("int")).alias("surplus_rows"),
        rows_digest(weight).alias("digest"),
    )
    return (
        period_stats.filter("row_count != 0")
        .unionByName(_profile_headers(headers), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *_period_aggregates(),
            expr("string(sum(IF(is_total, NULL, digest))) AS digest"),
            expr("zeroifnull(sum(row_count)) AS row_count"),
            expr("zeroifnull(sum(surplus_rows)) AS surplus_rows"),
            expr("any(has_period_column) AS has_period_column"),
            expr("any(has_unknown_column) AS has_unknown_column"),
        )
        .withColumn("verdict", first_match(FILE_CHECKS, OK))
    )


def _profile_grain(
    df: DataFrame, batch_col: str, compare: Comparison, limits: Mapping[str, int]
) -> DataFrame:
    is_invalid = expr(_MISSING_REQUIRED_VALUE) | too_long(limits)
    code_stats = df.groupBy(batch_col, compare("org_code").alias("code_key")).agg(
        count("*").alias("row_count"), count_if(is_invalid).alias("bad_rows")
    )
    return code_stats.groupBy(batch_col).agg(
        expr("sum(row_count) AS row_count"),
        expr("count_if(row_count > 1) AS repeated_codes"),
        expr("sum(bad_rows) AS bad_rows"),
    )


def profile_months(staged: DataFrame, *group_cols: str) -> DataFrame:
    """Count the distinct ``report_month`` values, including null, and find the latest month among them."""
    labels = staged.select(*group_cols, "report_month").distinct()
    return labels.groupBy(*group_cols).agg(
        count("*").alias("month_values"),
        F.max(label_month("report_month")).alias("month_start"),
    )


def validate_batches(
    staged: DataFrame,
    batch_col: str,
    compare: Comparison = folded,
    limits: Mapping[str, int] = PROVIDER_LENGTH_LIMITS,
) -> DataFrame:
    """Check that each batch has a single month, unique codes and values that meet the dimension's constraints."""
    profile = _profile_grain(staged, batch_col, compare, limits).join(
        profile_months(staged, batch_col), batch_col
    )
    return profile.withColumn("verdict", first_match(MONTH_CHECKS | GRAIN_CHECKS, OK))


def validate_staging(staged: DataFrame, compare: Comparison = folded) -> DataFrame:
    """Validate the staging table for merging in a single scan. Return one row, or none if the table is empty."""
    code_stats = staged.groupBy("report_month", compare("org_code")).agg(
        count("*").alias("row_count"),
        count_if(expr(_MISSING_REQUIRED_VALUE)).alias("bad_rows"),
        rows_digest().alias("digest"),
    )
    sums = [F.sum(name).alias(name) for name in ("row_count", "bad_rows", "digest")]
    month_stats = code_stats.groupBy("report_month").agg(
        expr("count_if(row_count > 1) AS repeated_codes"), *sums
    )
    profile = month_stats.agg(
        count("*").alias("month_values"),
        F.max(label_month("report_month")).alias("month_start"),
        F.sum("repeated_codes").alias("repeated_codes"),
        *sums,
    )
    return profile.filter("row_count > 0").withColumns(
        {
            "verdict": first_match(MONTH_CHECKS | GRAIN_CHECKS, OK),
            "digest": col("digest").cast("string"),
        }
    )


def validate_loads(df: DataFrame, compare: Comparison = folded) -> DataFrame:
    """Run the staging and merge checks on each file, in a single scan of rows already parsed into the file columns.

    ``row_count`` excludes totals rows. Codes are compared within each period, since a file with multiple
    periods is rejected before the duplicate check applies.
    """
    code_stats = df.groupBy("file_name", "period", compare("org_code")).agg(
        count("*").alias("row_count"),
        count_if(too_long(FILE_LENGTH_LIMITS)).alias("long_rows"),
        count_if(expr(_MISSING_REQUIRED_VALUE)).alias("bad_rows"),
    )
    period_stats = code_stats.groupBy("file_name", "period").agg(
        is_totals_period().alias("is_total"),
        expr("count_if(row_count > 1) AS repeated_codes"),
        *(F.sum(name).alias(name) for name in ("row_count", "long_rows", "bad_rows")),
    )
    file_stats = period_stats.groupBy("file_name").agg(
        *_period_aggregates(),
        *(
            expr(f"sum(IF(is_total, 0, {name})) AS {name}")
            for name in ("row_count", "repeated_codes", "bad_rows")
        ),
    )
    checks = {
        name: predicate
        for name, predicate in FILE_CHECKS.items()
        if name not in _LAYOUT_CHECKS
    } | GRAIN_CHECKS
    return file_stats.withColumn("verdict", first_match(checks, OK))


def reject_older_months(results: DataFrame, *order_cols: str) -> DataFrame:
    """Reject each valid batch whose month is older than that of a valid batch submitted before it."""
    running_window = Window.orderBy(*map(asc_nulls_last, order_cols))
    valid_month = when(col("verdict") == OK, col("month_start"))
    is_older = valid_month < F.max(valid_month).over(running_window)
    return results.withColumn(
        "verdict", when(is_older, OLDER_MONTH).otherwise(col("verdict"))
    )


def collect_batches(
    results: DataFrame, batch_col: str, *order_cols: str
) -> list[Batch]:
    """Collect validation results as one ``Batch`` per file or load, sorted by submission order and then by name."""
    ordered = results.coalesce(1).sortWithinPartitions(
        *map(asc_nulls_last, order_cols), batch_col
    )
    fields = [
        name
        for name in (batch_col, "month_start", "row_count", "verdict", "digest")
        if name in results.columns
    ]
    return [Batch(*row) for row in ordered.select(*fields).collect()]


def validate_against_dimensions(
    batches: Iterable[Batch],
    latest_month: date | None = None,
    has_conflicts: bool = False,
) -> list[Batch]:
    """Apply the checks that depend on the state of the dimensions.

    Batches older than the latest loaded month are rejected, but that month itself may be resubmitted. Nothing
    is merged while the dimensions have conflicts, meaning a code with multiple current versions.
    """
    checked_batches = []
    for batch in batches:
        if batch.ok and has_conflicts:
            batch = replace(batch, verdict=CURRENT_CONFLICT)
        elif batch.ok and latest_month and batch.month < latest_month:
            batch = replace(batch, verdict=OLDER_MONTH)
        elif batch.ok:
            latest_month = batch.month
        checked_batches.append(batch)
    return checked_batches
