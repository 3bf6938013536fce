"""Queries that run a warehouse job end to end and return its stored output."""

import os
import uuid
from contextlib import nullcontext
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, when

from wardledger.functions.months import label_month
from wardledger.functions.text import first_match
from wardledger.operators.facts import (
    aggregate_quarterly_performance,
    with_version_attribute,
)
from wardledger.operators.files import with_delivery_time
from wardledger.operators.gates import (
    validate_against_dimensions,
    collect_batches,
    validate_loads,
)
from wardledger.operators.returns import select_provider_columns
from wardledger.plans import dimensions, facts, staging, upkeep
from wardledger.plans.merging import prepare_incremental_merges
from wardledger.plans.publishing import DATABASE_STAGING, export_staging
from wardledger.plans.warehouse import (
    DIM_DATE,
    DIM_PROVIDER,
    FACTS,
    PROVIDER_VIEW,
    STAGING,
    Warehouse,
)
from wardledger.queries.inputs import (
    create_populated_warehouse,
    read_monthly_listing,
    read_monthly_rows,
    create_store,
    create_warehouse,
    read_published_versions,
    read_warehouse_tables,
)
from wardledger.sources.database import URL_SETTING, Database, trial_database
from wardledger.sources.tables import read_table


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and populate a warehouse, rerun the setup, and list the columns and row counts in the SQL catalog."""
    warehouse = create_warehouse(spark, database=f"wardledger_{uuid.uuid4().hex}")
    warehouse.set_up()
    warehouse.import_tables(read_warehouse_tables(spark, data_dir))
    warehouse.set_up()

    def describe_table(name: str) -> DataFrame:
        df = spark.table(f"{warehouse.database}.{name}")
        columns = df.groupBy().count().select("count", posexplode(lit(df.columns)))
        return columns.selectExpr(
            f"'{name}' AS object_name",
            "col AS column_name",
            "pos + 1 AS column_no",
            "count AS row_count",
        )

    return reduce(
        DataFrame.unionByName,
        map(describe_table, [STAGING, DIM_PROVIDER, DIM_DATE, PROVIDER_VIEW]),
    )


def staging_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a warehouse's staging table with the staged month and read it back."""
    return create_populated_warehouse(spark, data_dir, STAGING).read(STAGING)


def staging_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged month and count the rows written."""
    return staging.count_staged_rows(
        create_populated_warehouse(spark, data_dir, STAGING)
    )


def provider_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the code, parent and name of every staged row."""
    return select_provider_columns(read_table(spark, data_dir, "staged_month"))


def staging_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged month into a database twice and profile the resulting table.

    Uses the database configured in the environment, falling back to an embedded one.
    """
    staged = read_table(spark, data_dir, "staged_month")
    with (
        nullcontext(Database.from_environment())
        if URL_SETTING in os.environ
        else trial_database(spark)
    ) as database:
        database.replace_table(DATABASE_STAGING, staged)
        return export_staging(staged, database)


def transform_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged month and return the provider dimension."""
    warehouse = create_populated_warehouse(spark, data_dir)
    dimensions.merge_staged(warehouse)
    return read_published_versions(warehouse)


def provider_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the provider dimension from all monthly files and return it."""
    warehouse = create_warehouse(spark)
    dimensions.rebuild(warehouse, read_monthly_rows(spark, data_dir))
    return read_published_versions(warehouse)


def warehouse_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the existing provider dimension from the staged month and the monthly files, and return it."""
    warehouse = create_populated_warehouse(spark, data_dir)
    dimensions.catch_up(warehouse, read_monthly_rows(spark, data_dir))
    return read_published_versions(warehouse)


def load_restart_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: apply the staged batches, stop with one prepared but uncommitted, then restart."""
    batches = read_table(spark, data_dir, "staged_batches")
    interrupted = create_warehouse(spark)
    pending = dimensions.list_pending_batches(interrupted, batches)
    if valid_batches := [batch for batch in pending if batch.ok]:
        crash_batch = valid_batches[len(valid_batches) // 2]
        txn = interrupted.draft()
        for batch in prepare_incremental_merges(
            interrupted,
            txn,
            batches,
            "batch_id",
            pending[: pending.index(crash_batch) + 1],
        ):
            if batch != crash_batch:
                interrupted.publish(txn)

    restarted = Warehouse(spark, interrupted.path)
    dimensions.apply_batches(restarted, batches)
    versions = restarted.versions_with_source()
    return versions.withColumn("opened_batch_id", col("source").cast("long")).drop(
        "source", "load_timestamp"
    )


def warehouse_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged batches and return the load log: validation results, merge counts and new key ranges."""
    warehouse = create_warehouse(spark)
    dimensions.apply_batches(warehouse, read_table(spark, data_dir, "staged_batches"))
    return warehouse.load_log()


def dim_date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the months of the staged rows and revisions into the date dimension, and return it."""
    warehouse = create_populated_warehouse(spark, data_dir, DIM_DATE)
    staged, revised = (
        read_table(spark, data_dir, table).select("report_month")
        for table in ("staged_month", "revised_returns")
    )
    labels = staged.unionByName(revised).distinct()
    dimensions.add_months(
        warehouse, labels.select(label_month("report_month").alias("month_start"))
    )
    return warehouse.read(DIM_DATE)


def dimension_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest month's load and return the provider dimension."""
    warehouse = create_populated_warehouse(spark, data_dir, DIM_PROVIDER, DIM_DATE)
    rolled_back = upkeep.roll_back(warehouse)
    return read_published_versions(warehouse).filter(lit(rolled_back is not None))


def dimension_span_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider dimension after repairing reversed or overlapping validity spans and incorrect flags."""
    warehouse = create_populated_warehouse(spark, data_dir, DIM_PROVIDER, DIM_DATE)
    upkeep.repair_providers(warehouse)
    return read_published_versions(warehouse)


def dimension_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the provider dimension and return the stored mapping from old keys to surviving keys."""
    warehouse = create_populated_warehouse(spark, data_dir, DIM_PROVIDER)
    upkeep.compact_providers(warehouse)
    return warehouse.read(upkeep.KEY_MAP)


def late_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the on-time files, backfill the late-arriving ones, and label each fact as inserted, kept or rekeyed."""
    rows = read_monthly_rows(spark, data_dir)
    warehouse = create_warehouse(spark)
    deliveries = with_delivery_time(
        validate_loads(rows), read_monthly_listing(spark, data_dir)
    )
    on_time_files = [
        batch.source
        for batch in validate_against_dimensions(
            collect_batches(deliveries, "file_name", "delivered_at")
        )
        if batch.ok
    ]
    facts.backfill_facts(warehouse, rows.filter(col("file_name").isin(on_time_files)))

    def read_facts_with_versions() -> DataFrame:
        versions = warehouse.read(DIM_PROVIDER).select(
            "provider_key", "valid_from", "valid_to"
        )
        return (
            warehouse.read(FACTS)
            .join(versions, "provider_key")
            .select("month_start", "org_code", *versions.columns)
        )

    before = (
        read_facts_with_versions()
        .drop("valid_to")
        .toDF("month_start", "org_code", "old_provider_key", "old_version_from")
    )
    late_batches = facts.backfill_late_months(warehouse, rows).batches
    after = read_facts_with_versions().withColumnsRenamed(
        {"valid_from": "version_from", "valid_to": "version_to"}
    )
    action = first_match(
        {
            "inserted": "old_provider_key IS NULL",
            "kept": "provider_key = old_provider_key",
        },
        "rekeyed",
    )

    # Read facts before the first late month only once: their files are not rewritten, and a retained key keeps its valid_from.
    is_rewritten = col("month_start") >= min(
        (batch.month for batch in late_batches if batch.ok), default=date.max
    )
    comparison = after.join(
        before.filter(is_rewritten), ["month_start", "org_code"], "left"
    )
    for old_col, new_col in (
        ("old_provider_key", "provider_key"),
        ("old_version_from", "version_from"),
    ):
        comparison = comparison.withColumn(
            old_col, when(is_rewritten, col(old_col)).otherwise(col(new_col))
        )
    return comparison.select(
        "month_start", "org_code", action.alias("action"), *comparison.columns[2:]
    )


def provider_import_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import another warehouse's provider dimension and return each version with its rejection ``reason``, if any."""
    warehouse = create_warehouse(spark)
    upkeep.import_providers(warehouse, read_table(spark, data_dir, "provider_import"))
    return warehouse.read(upkeep.REJECTED_VERSIONS).unionByName(
        warehouse.read(DIM_PROVIDER), allowMissingColumns=True
    )


def fact_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged month's facts and join each to the provider version that is current after the merge."""
    warehouse = create_populated_warehouse(spark, data_dir)
    facts.load_staged_facts(warehouse)
    return with_version_attribute(
        warehouse.read(FACTS), warehouse.read(DIM_PROVIDER), "reason_status"
    )


def fact_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill facts from all monthly files and join each to the provider version valid in its month."""
    warehouse = create_warehouse(spark)
    facts.backfill_facts(warehouse, read_monthly_rows(spark, data_dir))
    return with_version_attribute(
        warehouse.read(FACTS), warehouse.read(DIM_PROVIDER), "org_name"
    )


def fact_quarterly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate four-hour performance by quarter and parent from the stored facts and both dimensions."""
    warehouse = create_warehouse(spark)
    facts.backfill_facts(warehouse, read_monthly_rows(spark, data_dir))
    snapshot = warehouse.snapshot()
    return aggregate_quarterly_performance(
        snapshot.read(FACTS), snapshot.read(DIM_PROVIDER), snapshot.read(DIM_DATE)
    )


def fact_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late revisions into the stored monthly figures and return the result."""
    store = create_store(spark)
    facts.store_figures(store, read_monthly_rows(spark, data_dir))
    facts.merge_revisions(store, read_table(spark, data_dir, "revised_returns"))
    return store.read(facts.FIGURES).drop("revised_at")
