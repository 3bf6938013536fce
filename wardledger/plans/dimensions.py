"""Jobs that maintain the month and provider dimensions.

Each job validates its input, writes both dimensions in a transaction, and commits them together with the load log
entries. A rejected batch changes neither dimension. An interrupted job is safe to rerun.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import chain
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from wardledger.operators.calendar import build_missing_month_rows, list_months
from wardledger.operators.evidence import build_batch_evidence
from wardledger.operators.gates import (
    Batch,
    validate_against_dimensions,
    validate_batches,
    collect_batches,
    validate_loads,
    validate_staging,
)
from wardledger.operators.returns import drop_totals
from wardledger.plans.merging import prepare_incremental_merges, prepare_merge
from wardledger.plans.progress import Progress
from wardledger.plans.refusals import clear_evidence, store_evidence
from wardledger.plans.staging import Delivery
from wardledger.plans.warehouse import DIM_DATE, DIM_PROVIDER, FACTS, STAGING, Warehouse
from wardledger.schema import PROVIDER_COLUMNS
from wardledger.session import run_concurrently
from wardledger.sources.csv_files import CSV_SUFFIX
from wardledger.sources.store import Draft

EMPTY_STAGING = "empty_staging"


def _filter_unapplied_batches(txn: Draft, batches: Sequence[Batch]) -> list[Batch]:
    applied_sources = Progress(txn).applied_sources()
    return [batch for batch in batches if str(batch.source) not in applied_sources]


def _read_staged_batch(warehouse: Warehouse, txn: Draft) -> tuple[DataFrame, Batch]:
    """Return the staged rows and their validated batch, whose source identifies the write that staged them."""
    source = "/".join([STAGING, *txn.folders(STAGING)])
    staged_df = txn.read(STAGING)
    source_col = lit(source).alias("source")
    batches = collect_batches(
        validate_staging(staged_df, warehouse.rules.compare).select("*", source_col),
        "source",
    )
    return staged_df.select(source_col, *PROVIDER_COLUMNS), (
        batches[0] if batches else Batch(source, None, 0, EMPTY_STAGING)
    )


def prepare_staged_merge(warehouse: Warehouse, txn: Draft) -> Batch:
    """Merge the staged month in the transaction and return its validation result. Store evidence if it is rejected."""
    providers_df, batch = _read_staged_batch(warehouse, txn)
    staged_df = txn.read(STAGING).withColumn("file_name", lit(batch.source))
    progress = Progress(txn)
    validated = validate_against_dimensions(
        [batch], progress.latest_month, progress.has_conflicts
    )
    store_evidence(
        txn,
        validated,
        lambda rejections_df, _: build_batch_evidence(
            staged_df, rejections_df, warehouse.rules.compare
        ),
    )
    return prepare_merge(warehouse, txn, providers_df, "source", validated)[0]


def merge_staged(warehouse: Warehouse) -> Batch:
    """Merge the staged month into both dimensions. Rerunning the merge leaves them unchanged."""
    txn = warehouse.draft()
    batch = prepare_staged_merge(warehouse, txn)
    warehouse.publish(txn)
    return batch


def load_folder(
    warehouse: Warehouse, folder: str, multiline: bool = False
) -> list[Batch]:
    """Load a folder's CSV files through staging into the dimensions, committing one month at a time.

    Changes are detected by content, not modification time. A file that matches the rows last merged for its month is
    skipped and not returned. A corrected file is merged for the latest month and rejected for an older one. Raises
    FileNotFoundError if the folder has no CSV file.
    """
    txn = warehouse.draft()
    delivery = Delivery(warehouse.spark, folder, multiline=multiline)
    progress = Progress(txn)
    compare = warehouse.rules.compare
    pending_files = {}
    for file in delivery.passed:
        if progress.is_merged(file):
            progress.record_delivery(file, is_unchanged=True)
            clear_evidence(txn, [file])
        else:
            pending_files[file.source] = file

    def write_pending_files() -> dict[str, list[str]]:
        return (
            txn.write_aside(
                STAGING, delivery.staged_rows(pending_files.values()), by="report_month"
            )
            if pending_files
            else {}
        )

    store_rejection_evidence = partial(
        store_evidence, txn, delivery.refused, delivery.evidence
    )
    folders_by_month, _ = run_concurrently(
        warehouse.spark, [write_pending_files, store_rejection_evidence]
    )
    staged_df = txn.read(STAGING, chain.from_iterable(folders_by_month.values()))
    staged_df = staged_df.withColumn(
        "file_name", concat("report_month", lit(CSV_SUFFIX))
    )
    validated = [
        replace(
            pending_files[batch.source],
            row_count=batch.row_count,
            verdict=batch.verdict,
        )
        for batch in collect_batches(
            validate_batches(staged_df, "file_name", compare), "file_name"
        )
    ]
    validated = validate_against_dimensions(
        validated, progress.latest_month, progress.has_conflicts
    )
    store_evidence(
        txn,
        validated,
        lambda rejections_df, _: build_batch_evidence(
            staged_df, rejections_df, compare
        ),
    )

    files = sorted([*validated, *delivery.refused], key=attrgetter("source"))
    for file in prepare_incremental_merges(
        warehouse, txn, staged_df, "file_name", files
    ):
        progress.record_delivery(file)
        if file.ok:
            txn.point(STAGING, folders_by_month[file.label])
            clear_evidence(txn, [file])
        warehouse.publish(txn)
    if not files:
        # The dimensions are unchanged, but the warehouse may not be registered in this session's catalog yet.
        warehouse.publish(txn)
    return files


def list_pending_batches(warehouse: Warehouse, df: DataFrame) -> list[Batch]:
    """Return the unapplied batches in ``batch_id`` order, with their validation results."""
    txn = warehouse.draft()
    batches = collect_batches(
        validate_batches(df, "batch_id", warehouse.rules.compare), "batch_id"
    )
    return validate_against_dimensions(
        _filter_unapplied_batches(txn, batches), Progress(txn).latest_month
    )


def apply_batches(warehouse: Warehouse, df: DataFrame) -> list[Batch]:
    """Apply the pending batches, committing each one separately.

    The latest month can be reloaded: unchanged data is a no-op, and corrected data opens new versions.
    """
    txn = warehouse.draft()
    batches = list_pending_batches(warehouse, df)
    # Create a new warehouse's empty tables even if there is nothing to apply.
    warehouse.publish(txn)
    for _ in prepare_incremental_merges(warehouse, txn, df, "batch_id", batches):
        warehouse.publish(txn)
    return batches


def add_months(warehouse: Warehouse, months_df: DataFrame) -> None:
    """Add each ``month_start`` missing from the month dimension. Loads of earlier months are then rejected."""
    txn = warehouse.draft()
    txn.append(DIM_DATE, build_missing_month_rows(txn.read(DIM_DATE), months_df))
    Progress(txn).record_months(list_months(txn.read(DIM_DATE)))
    warehouse.publish(txn)


def catch_up(warehouse: Warehouse, df: DataFrame) -> list[Batch]:
    """Merge the staged month and then a backlog of monthly files, in one pass and one commit.

    Sources merged by an earlier run are skipped, so the backlog can be submitted whole or in parts.
    """
    txn = warehouse.draft()
    backlog_df = df.filter(
        ~col("file_name").isin(sorted(Progress(txn).applied_sources()))
    )
    batches = collect_batches(
        validate_loads(backlog_df, compare=warehouse.rules.compare), "file_name"
    )
    incoming_df = drop_totals(backlog_df).select(
        col("file_name").alias("source"), *PROVIDER_COLUMNS
    )

    staged_df, staged_batch = _read_staged_batch(warehouse, txn)
    if staged_batch.row_count:
        batches = [staged_batch, *batches]
        incoming_df = incoming_df.unionByName(staged_df)
    results = prepare_merge(
        warehouse, txn, incoming_df, "source", _filter_unapplied_batches(txn, batches)
    )
    warehouse.publish(txn)
    return results


def prepare_rebuild(warehouse: Warehouse, txn: Draft, df: DataFrame) -> list[Batch]:
    """Rebuild the transaction's dimensions from the monthly files. Facts are truncated, as their keys become invalid."""
    for table in {DIM_PROVIDER, DIM_DATE, FACTS}.intersection(txn.tables):
        txn.point(table, [])
    Progress(txn).start_over()
    batches = collect_batches(
        validate_loads(df, compare=warehouse.rules.compare), "file_name"
    )
    return prepare_merge(warehouse, txn, drop_totals(df), "file_name", batches)


def rebuild(warehouse: Warehouse, df: DataFrame) -> list[Batch]:
    """Rebuild both dimensions from all monthly files, with the same result as loading them sequentially."""
    txn = warehouse.draft()
    results = prepare_rebuild(warehouse, txn, df)
    warehouse.publish(txn)
    return results
