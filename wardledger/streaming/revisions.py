"""Incremental aggregates over the correction feed, which delivers duplicate and out-of-order messages.

Each micro-batch is deduplicated by ``revision_id`` and merged into a stored table. Late messages must never be
dropped, so processed IDs are retained indefinitely in a table partitioned by month. Duplicates fall in the same
month, so a micro-batch reads only the affected partitions, and the streaming query itself is stateless.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, to_date, trunc, when

from wardledger.functions.measures import attendances, breaches
from wardledger.functions.months import label_month, month_gap
from wardledger.functions.text import folded
from wardledger.operators.revisions import (
    RETURN_KEY,
    is_valid_revision,
    filter_valid_revisions,
)
from wardledger.plans.upsert import merge_aggregates, rebalance_by_partition
from wardledger.session import checkpointed
from wardledger.sources.store import Draft
from wardledger.streaming.runner import StreamJob, TableSpec

LATEST_REVISIONS = TableSpec(
    "latest_revisions",
    "month_start DATE, org_code STRING, revised_at TIMESTAMP_NTZ, revision_id BIGINT, org_name STRING,"
    " attendances BIGINT, breaches BIGINT, revision_count BIGINT",
    partition_by="month_start",
)
DAILY_REVISIONS = TableSpec(
    "daily_revisions",
    "revised_day DATE, parent_key STRING, revision_count BIGINT, unusable_count BIGINT, max_lag_months INT,"
    " revised_month DATE",
    partition_by="revised_month",
)


def _build_incremental_aggregation_job(
    name: str,
    stream_df: DataFrame,
    table: TableSpec,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    partition_col = table.partition_by
    seen_table = TableSpec(
        f"{table.name}_seen",
        f"revision_id BIGINT, {partition_col} DATE",
        partition_by=partition_col,
    )

    def process_batch(txn: Draft, batch_df: DataFrame) -> None:
        batch_df = checkpointed(batch_df.dropDuplicates(["revision_id"]))
        seen_ids = txn.read(seen_table.name).filter(
            col(partition_col).isin(batch_df.agg(collect_set(partition_col)).first()[0])
        )
        new_revisions = checkpointed(
            batch_df.join(seen_ids, "revision_id", "left_anti")
        )
        merge_aggregates(txn, table.name, new_revisions, aggregate_fn)
        txn.append(
            seen_table.name,
            rebalance_by_partition(
                new_revisions.select("revision_id", partition_col), partition_col
            ),
        )

    return StreamJob(name, stream_df, process_batch, [table, seen_table])


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    aggregated = rows.groupBy(RETURN_KEY).agg(
        expr(
            "max(struct(revised_at, revision_id, org_name, attendances, breaches)) AS winner"
        ),
        expr("sum(revision_count) AS revision_count"),
    )
    return aggregated.select(*RETURN_KEY, "winner.*", "revision_count")


def keep_latest_revisions(revisions: DataFrame) -> StreamJob:
    """Build a job that maintains the latest valid revision and the revision count for each month and code."""
    stream_df = filter_valid_revisions(revisions).select(
        *RETURN_KEY,
        "revised_at",
        "revision_id",
        "org_name",
        attendances().alias("attendances"),
        breaches().alias("breaches"),
        lit(1).alias("revision_count"),
    )
    return _build_incremental_aggregation_job(
        "keep_latest_revisions", stream_df, LATEST_REVISIONS, _get_latest_revisions
    )


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("revised_month", "revised_day", "parent_key").agg(
        expr("sum(revision_count) AS revision_count"),
        expr("sum(unusable_count) AS unusable_count"),
        expr("max(max_lag_months) AS max_lag_months"),
    )


def count_revisions_by_day(revisions: DataFrame) -> StreamJob:
    """Build a job that maintains total and invalid revision counts and the maximum lag in months per day and parent."""
    stream_df = revisions.filter("revised_at IS NOT NULL").select(
        "revision_id",
        trunc("revised_at", "month").alias("revised_month"),
        to_date("revised_at").alias("revised_day"),
        folded("parent_org").alias("parent_key"),
        lit(1).alias("revision_count"),
        (~is_valid_revision()).cast("int").alias("unusable_count"),
        when(
            is_valid_revision(), month_gap(label_month("report_month"), "revised_at")
        ).alias("max_lag_months"),
    )
    return _build_incremental_aggregation_job(
        "count_revisions_by_day", stream_df, DAILY_REVISIONS, _aggregate_daily_totals
    )
