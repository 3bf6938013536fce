"""Input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wardledger import schema

TABLE_SCHEMAS = {
    "monthly_returns": schema.FILE_ROWS,
    "inbox_lines": schema.CSV_LINES,
    "archive_lines": schema.CSV_LINES,
    "folder_files": schema.FOLDER_LISTING,
    "staged_month": schema.STAGING,
    "staged_batches": schema.STAGED_BATCHES,
    "dim_provider": schema.DIM_PROVIDER,
    "dim_date": schema.DIM_DATE,
    "provider_import": schema.DIM_PROVIDER,
    "revised_returns": schema.REVISIONS,
    "recode_reviews": schema.RECODE_REVIEWS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
