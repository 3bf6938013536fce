"""Input readers and scratch store helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans.warehouse import DIM_DATE, DIM_PROVIDER, STAGING, Warehouse
from wardledger.session import new_scratch_path
from wardledger.sources.store import Store
from wardledger.sources.tables import read_table

# Maps each warehouse table to its source table in the data folder.
_WAREHOUSE_INPUTS = {
    STAGING: "staged_month",
    DIM_PROVIDER: "dim_provider",
    DIM_DATE: "dim_date",
}


def read_monthly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed but unvalidated rows of the monthly files."""
    return read_table(spark, data_dir, "monthly_returns")


def read_monthly_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing of monthly files with their delivery times."""
    return read_table(spark, data_dir, "folder_files").filter("folder = 'monthly'")


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the session's shared scratch folder."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_warehouse(spark: SparkSession, database: str | None = None) -> Warehouse:
    """Create an empty warehouse in the session's shared scratch folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), database)


def read_warehouse_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read the given warehouse tables from the data folder. Defaults to staging and both dimensions."""
    return {
        table: read_table(spark, data_dir, _WAREHOUSE_INPUTS[table])
        for table in tables or _WAREHOUSE_INPUTS
    }


def create_populated_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a warehouse with the given tables from the data folder. Defaults to staging and both dimensions."""
    warehouse = create_warehouse(spark)
    warehouse.import_tables(read_warehouse_tables(spark, data_dir, *tables))
    return warehouse


def read_published_versions(warehouse: Warehouse) -> DataFrame:
    """Read the provider dimension without ``load_timestamp``, which varies between runs."""
    return warehouse.read(DIM_PROVIDER).drop("load_timestamp")
