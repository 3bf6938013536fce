"""Provider SCD2 histories computed on the fly, without a warehouse."""

from operator import attrgetter

from pyspark.sql import DataFrame

from wardledger.operators.files import with_delivery_time
from wardledger.operators.gates import (
    validate_against_dimensions,
    validate_batches,
    collect_batches,
    validate_loads,
)
from wardledger.operators.returns import drop_totals
from wardledger.operators.scd2 import MergeCounts, ProviderMerge, diff_histories
from wardledger.session import create_local_dataframe


def build_history_from_files(rows: DataFrame) -> ProviderMerge:
    """Build the provider history by merging the monthly files that pass validation, in month order."""
    return ProviderMerge(
        drop_totals(rows),
        "file_name",
        collect_batches(validate_loads(rows), "file_name"),
    )


def compute_batch_merge_counts(batches: DataFrame) -> DataFrame:
    """Compute the seven merge counts for each batch that an empty warehouse would accept."""
    validated = validate_against_dimensions(
        collect_batches(validate_batches(batches, "batch_id"), "batch_id")
    )
    merge = ProviderMerge(batches, "batch_id", validated)
    count_rows = [
        (batch.source, batch.label, *counts)
        for batch, counts in zip(merge.accepted, merge.move_counts(), strict=True)
    ]
    columns = [
        "batch_id BIGINT",
        "report_month STRING",
        *(f"{field} BIGINT" for field in MergeCounts._fields),
    ]
    return create_local_dataframe(batches.sparkSession, count_rows, ", ".join(columns))


def diff_late_month_history(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the changes needed to backfill late-arriving files into a history loaded in delivery order."""
    delivered_batches = collect_batches(
        with_delivery_time(validate_loads(rows), listing), "file_name", "delivered_at"
    )
    providers = drop_totals(rows)
    without_late = ProviderMerge(
        providers, "file_name", validate_against_dimensions(delivered_batches)
    )
    backfilled = ProviderMerge(
        providers, "file_name", sorted(delivered_batches, key=attrgetter("source"))
    )
    return diff_histories(without_late.spans(), backfilled.spans())
