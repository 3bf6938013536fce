"""Merge validated batches into both dimensions within a transaction. The caller decides when to commit."""

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from wardledger.functions.months import month_attributes
from wardledger.operators.gates import Batch, validate_against_dimensions
from wardledger.operators.scd2 import MergeCounts, ProviderMerge
from wardledger.plans.progress import Progress
from wardledger.plans.warehouse import DIM_DATE, DIM_PROVIDER, Warehouse
from wardledger.session import create_local_dataframe, run_concurrently
from wardledger.sources.store import Draft

# Number of batches computed per pass, which caps the work lost if the job is interrupted.
BATCHES_PER_PASS = 36

# The provider dimension partition that a merge overwrites. The other partition is only appended to.
_CURRENT_PARTITION = ["true"]


class _BatchOutput(NamedTuple):
    """One batch's merge counts and dimension folders, which are written but not yet attached to the tables."""

    provider_folders: list[str]
    month_folders: list[str]
    moves: MergeCounts


def prepare_merge(
    warehouse: Warehouse,
    txn: Draft,
    df: DataFrame,
    batch_col: str,
    batches: Sequence[Batch],
) -> list[Batch]:
    """Merge all batches in the transaction, writing only the final state, and return their validation results."""
    progress = Progress(txn)
    batches = validate_against_dimensions(
        batches, progress.latest_month, progress.has_conflicts
    )
    merge = ProviderMerge(
        df, batch_col, batches, txn.read(DIM_PROVIDER), warehouse.rules
    )
    merge_counts = iter(_write_final_state(txn, merge) if merge.accepted else [])
    for batch in batches:
        if batch.ok:
            progress.record_merge(batch, next(merge_counts))
        else:
            progress.record_refusal(batch)
    return batches


def prepare_incremental_merges(
    warehouse: Warehouse,
    txn: Draft,
    df: DataFrame,
    batch_col: str,
    batches: Sequence[Batch],
    per_pass: int = BATCHES_PER_PASS,
) -> Iterator[Batch]:
    """Merge the batches in order, yielding each validation result once the transaction reflects that batch.

    Each pass uses one shuffle and one write to produce the dimension state after each of its batches. Advancing
    the transaction to the next batch then only swaps folders.
    """
    progress = Progress(txn)
    for chunk in batched(
        validate_against_dimensions(
            batches, progress.latest_month, progress.has_conflicts
        ),
        per_pass,
    ):
        merge = ProviderMerge(
            df, batch_col, chunk, txn.read(DIM_PROVIDER), warehouse.rules
        )
        outputs = iter(_write_batch_outputs(txn, merge) if merge.accepted else [])
        for batch in chunk:
            if batch.ok:
                output = next(outputs)
                txn.drop_partitions(DIM_PROVIDER, _CURRENT_PARTITION)
                txn.attach(DIM_PROVIDER, output.provider_folders)
                txn.point(DIM_DATE, output.month_folders)
                progress.record_merge(batch, output.moves)
            else:
                progress.record_refusal(batch)
            yield batch


def _write_final_state(txn: Draft, merge: ProviderMerge) -> list[MergeCounts]:
    versions_df = merge.live_versions(Progress(txn).highest_key)
    months_df = _build_month_dimension(txn, merge)
    *_, merge_counts = run_concurrently(
        txn.spark,
        [
            lambda: txn.replace_partitions(
                DIM_PROVIDER, versions_df, "is_current", _CURRENT_PARTITION
            ),
            lambda: txn.replace(DIM_DATE, months_df),
            merge.move_counts,
        ],
    )
    return merge_counts


def _write_batch_outputs(txn: Draft, merge: ProviderMerge) -> list[_BatchOutput]:
    versions_df = merge.live_versions_by_load(Progress(txn).highest_key)
    load_no_col = explode(sequence("first_load", lit(len(merge.accepted))))
    months_df = _build_month_dimension(txn, merge).withColumn("after_load", load_no_col)
    provider_folders, month_folders, merge_counts = run_concurrently(
        txn.spark,
        [
            lambda: txn.write_aside(DIM_PROVIDER, versions_df, by="after_load"),
            lambda: txn.write_aside(DIM_DATE, months_df, by="after_load"),
            merge.move_counts,
        ],
    )
    return [
        _BatchOutput(
            provider_folders[str(load_no)], month_folders[str(load_no)], load_counts
        )
        for load_no, load_counts in enumerate(merge_counts, 1)
    ]


def _build_month_dimension(txn: Draft, merge: ProviderMerge) -> DataFrame:
    """Build the post-merge month dimension, where ``first_load`` is the first load after which each month exists."""
    months = [batch.month for batch in merge.accepted]
    # Accepted months never precede the latest month, so only that one can already be in the dimension.
    new_months = [
        (month, months.index(month) + 1)
        for month in set(months) - {Progress(txn).latest_month}
    ]
    new_months_df = create_local_dataframe(
        txn.spark, new_months, "month_start DATE, first_load INT"
    )
    existing_df = txn.read(DIM_DATE).withColumn("first_load", lit(1))
    return existing_df.unionByName(
        new_months_df.select("*", *month_attributes("month_start"))
    ).coalesce(1)
