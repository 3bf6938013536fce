"""Read a folder's CSV files, optionally limited to ``file_names``, into one DataFrame without validation."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardledger.operators.audit import (
    IDENTITY_COLUMNS,
    deduplicate_codes,
    with_identity_keys,
)
from wardledger.operators.files import number_files
from wardledger.operators.headers import filter_auditable_files, conform_rows
from wardledger.schema import FILE_COLUMNS, FILE_ROWS
from wardledger.sources.csv_files import file_rows
from wardledger.sources.csv_folder import CsvFolder


def scan_monthly_files(
    spark: SparkSession,
    folder: str,
    file_names: Collection[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read all rows as strings, with columns mapped by header name and rows numbered in file order."""
    csv_folder = CsvFolder(spark, folder, file_names, multiline)
    df = file_rows(csv_folder.numbered_lines, csv_folder.headers)
    return df.select(
        "file_name", col("row_id").alias("row_no"), *FILE_COLUMNS, "has_surplus"
    )


def read_file_rows(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Read the folder's rows in the schema that reports and backfills expect. ``row_id`` increases within each file."""
    df = scan_monthly_files(spark, folder, multiline=multiline)
    return df.withColumnRenamed("row_no", "row_id").select(FILE_ROWS.names)


def scan_audit_series(
    spark: SparkSession, folder: str, file_names: Collection[str] | None = None
) -> DataFrame:
    """Read the audit input: one row per file and provider code, with the file number and comparison keys."""
    csv_folder = CsvFolder(spark, folder, file_names)
    files_df = filter_auditable_files(csv_folder.headers)
    series_df = with_identity_keys(
        deduplicate_codes(conform_rows(csv_folder.numbered_lines, files_df))
    )
    return series_df.join(number_files(files_df), "file_name").select(
        "file_name",
        "file_no",
        "org_code",
        "org_name",
        col("parent_org").alias("parent_name"),
        *IDENTITY_COLUMNS
    )
