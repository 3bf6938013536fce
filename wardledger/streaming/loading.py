"""Streaming jobs that stage incoming files and merge them into the dimensions."""

from pyspark.sql import DataFrame, SparkSession

from wardledger import schema
from wardledger.operators.files import with_delivery_time
from wardledger.operators.gates import collect_batches, validate_loads
from wardledger.operators.returns import drop_totals
from wardledger.plans.merging import prepare_merge
from wardledger.plans.staging import Delivery
from wardledger.plans.warehouse import Warehouse
from wardledger.sources.csv_folder import list_csv_files
from wardledger.sources.filesystem import Folder
from wardledger.sources.store import Draft
from wardledger.streaming.runner import StreamJob, TableSpec, stream_csv_file_names

STAGED_HISTORY = "staged_history"


def build_staging_job(spark: SparkSession, folder: str) -> StreamJob:
    """Build a job that validates each CSV file landing in a folder, stages valid months and logs rejections."""

    def list_skipped_files() -> set[str]:
        """Return the empty and hidden files. Spark's file source skips them, but their senders still need feedback."""
        entries = list_csv_files(Folder(spark, folder))
        return {
            entry.name
            for entry in entries
            if entry.is_hidden or not (entry.size or entry.is_folder)
        }

    def reject_skipped_files(txn: Draft) -> None:
        if names := list_skipped_files():
            Delivery(spark, folder, names).record_refusals(txn)

    def process_batch(txn: Draft, batch_df: DataFrame) -> None:
        delivery = Delivery(
            spark,
            folder,
            {row.file_name for row in batch_df.distinct().collect()}
            | list_skipped_files(),
        )
        delivery.record_refusals(txn)
        txn.replace_partitions(
            STAGED_HISTORY, delivery.staged_rows(delivery.passed), "report_month"
        )

    history_table = TableSpec(STAGED_HISTORY, schema.STAGING, "report_month")
    return StreamJob(
        "stage_arrivals",
        stream_csv_file_names(spark, folder),
        process_batch,
        [history_table],
        reject_skipped_files,
    )


def build_dimension_merge_job(
    rows: DataFrame, warehouse: Warehouse, listing: DataFrame | None = None
) -> StreamJob:
    """Build a job that merges a stream of complete monthly files into both dimensions.

    Files in a micro-batch are ordered by their delivery time in ``listing`` if given, otherwise by name.
    A file that arrives after a later month is rejected and logged, and is not retried.
    """

    def process_batch(txn: Draft, batch_df: DataFrame) -> None:
        validation_results = validate_loads(batch_df, compare=warehouse.rules.compare)
        if listing is None:
            batches = collect_batches(validation_results, "file_name")
        else:
            batches = collect_batches(
                with_delivery_time(validation_results, listing),
                "file_name",
                "delivered_at",
            )
        prepare_merge(warehouse, txn, drop_totals(batch_df), "file_name", batches)

    return StreamJob("merge_arrivals", rows, process_batch)
