"""Data quality queries on batches, rows, measures and dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardledger.operators import constraints, gates, row_checks, versions
from wardledger.plans.publishing import QUARANTINED_ROWS, quarantine_rows
from wardledger.queries.inputs import read_monthly_rows, create_store
from wardledger.reports import quality
from wardledger.schema import (
    FILE_LENGTH_LIMITS,
    REQUIRED_VERSION_COLUMNS,
    VERSION_LENGTH_LIMITS,
)
from wardledger.sources.tables import read_table


def period_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in each monthly file and whether they match the file's month."""
    return quality.count_periods(read_monthly_rows(spark, data_dir))


def batch_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the dimension merge would accept each staged batch, with the reason for any rejection."""
    validation_results = gates.validate_batches(
        read_table(spark, data_dir, "staged_batches"), "batch_id"
    )
    return gates.reject_older_months(validation_results, "batch_id").select(
        "batch_id", "row_count", "month_values", "repeated_codes", "bad_rows", "verdict"
    )


def check_single_batch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged batches that do not contain exactly one distinct month."""
    month_profile = gates.profile_months(
        read_table(spark, data_dir, "staged_batches"), "batch_id"
    )
    return month_profile.filter(gates.MONTH_CHECKS["month_values"]).select(
        "batch_id", "month_values"
    )


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes repeated within a monthly file, either as exact duplicates or as conflicting rows."""
    return row_checks.find_grain_violations(read_monthly_rows(spark, data_dir))


def returns_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and invalid rows separately, and return the quarantined rows with their rejection reason."""
    store = create_store(spark)
    quarantine_rows(store, read_monthly_rows(spark, data_dir))
    return store.read(QUARANTINED_ROWS).select(
        "row_id", "file_name", "org_code", "reason"
    )


def check_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each column constraint in the imported dimension and the monthly files."""

    def count_violations(
        table: str, required_columns: tuple[str, ...], length_limits: dict[str, int]
    ) -> DataFrame:
        violations = constraints.column_violations(
            read_table(spark, data_dir, table), required_columns, length_limits
        )
        return violations.select(lit(table).alias("table_name"), "*")

    return count_violations(
        "provider_import", REQUIRED_VERSION_COLUMNS, VERSION_LENGTH_LIMITS
    ).unionByName(count_violations("monthly_returns", (), FILE_LENGTH_LIMITS))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and duplicate current codes in the dimensions to be imported."""
    return constraints.key_violations(
        read_table(spark, data_dir, "provider_import"),
        read_table(spark, data_dir, "dim_date"),
    )


def dimension_span_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider versions with empty, reversed or overlapping validity spans, or an incorrect current flag."""
    return versions.find_span_violations(read_table(spark, data_dir, "dim_provider"))


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's totals row against the sum of its provider rows."""
    return quality.reconcile_totals(read_monthly_rows(spark, data_dir))


def measure_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string values of the measure columns in each file."""
    return quality.profile_measures(read_monthly_rows(spark, data_dir))


def measure_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly returns that report more four-hour breaches than attendances."""
    return quality.find_invalid_breach_counts(read_monthly_rows(spark, data_dir))


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers that reported, and those with complete data, by month and parent."""
    return quality.coverage_by_parent(read_monthly_rows(spark, data_dir))


def attendance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attendance outliers relative to each provider's baseline."""
    return quality.find_attendance_outliers(read_monthly_rows(spark, data_dir))
