"""Queries on delivered files: load order, headers, periods and staging validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardledger.functions.months import file_stem, month_label, period_month
from wardledger.operators import files, gates, headers, returns
from wardledger.queries.inputs import read_monthly_rows
from wardledger.sources.csv_files import file_rows, read_headers
from wardledger.sources.tables import read_table


def _validate_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "inbox_lines")
    file_headers = read_headers(lines)
    return gates.validate_files(file_rows(lines, file_headers), file_headers)


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each folder's CSV files in load order, with missing months and late deliveries."""
    return files.build_manifest(read_table(spark, data_dir, "folder_files"))


def adjacent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly file with its sequence number and its previous and next file."""
    return files.number_files(read_monthly_rows(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, unexpected or out-of-order header columns in each delivered file."""
    return headers.detect_header_drift(
        read_headers(read_table(spark, data_dir, "inbox_lines"))
    )


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived file's code, name and parent headers, and flag whether it can be audited."""
    file_headers = read_headers(read_table(spark, data_dir, "archive_lines"))
    return headers.get_resolved_headers(headers.locate_audit_columns(file_headers))


def conform_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the rows of auditable archived files to a common schema of code, name and parent."""
    lines = read_table(spark, data_dir, "archive_lines")
    return headers.conform_rows(
        lines, headers.filter_auditable_files(read_headers(lines))
    )


def staging_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file passes staging validation, and which check fails first."""
    return _validate_inbox(spark, data_dir).select(
        "file_name", "row_count", "totals_rows", "period_values", "verdict"
    )


def check_one_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that do not have exactly one totals row."""
    return (
        _validate_inbox(spark, data_dir)
        .filter(gates.FILE_CHECKS["totals_rows"])
        .select("file_name", "totals_rows")
    )


def check_single_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files whose provider rows do not have exactly one distinct period."""
    invalid_files = _validate_inbox(spark, data_dir).filter(
        gates.FILE_CHECKS["period_values"]
    )
    return invalid_files.select("file_name", "period_values")


def check_filename_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files whose single period is unparseable or does not match the month in the file name."""
    is_invalid = f"({gates.FILE_CHECKS['period_unparsed']}) OR ({gates.FILE_CHECKS['month_mismatch']})"
    invalid_files = (
        _validate_inbox(spark, data_dir).filter("period_values = 1").filter(is_invalid)
    )
    return invalid_files.select(
        "file_name", "claimed_month", col("month_start").alias("period_month")
    )


def month_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month from each row's file name."""
    return read_monthly_rows(spark, data_dir).select(
        "row_id", "file_name", file_stem("file_name").alias("claimed_month")
    )


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct period string into a report month."""
    periods = read_monthly_rows(spark, data_dir).select("period").distinct()
    return periods.withColumn("report_month", month_label(period_month("period")))


def drop_total_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the monthly files, excluding totals rows."""
    return returns.drop_totals(read_monthly_rows(spark, data_dir))


def stamp_report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the report month, parsed from the period, to each provider row of the monthly files."""
    return returns.stamp_report_month(drop_total_row(spark, data_dir))
