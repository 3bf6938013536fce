"""Helpers for writing to date-partitioned tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set

from wardledger.operators.groups import join_null_safe
from wardledger.session import BROADCAST_LIMIT_BYTES, checkpointed, estimate_size_bytes
from wardledger.sources.store import Draft


def rebalance_by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows into a few evenly sized files per partition. Spark splits large partitions across tasks."""
    return df.hint("rebalance", partition_col)


def upsert(
    txn: Draft,
    table: str,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    partition_col: str,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> None:
    """Upsert one row per key into a table partitioned by the date ``partition_col``, which the keys must determine.

    Only the affected partitions are read and rewritten. The updated keys are broadcast if they fit within
    ``broadcast_limit_bytes``, and shuffled otherwise.
    """
    updates_df = checkpointed(updates_df)
    txn.create(table, updates_df.schema, partition_by=partition_col)
    key_bytes_by_partition = dict(
        updates_df.groupBy(partition_col).agg(estimate_size_bytes(key_cols)).collect()
    )
    if not key_bytes_by_partition:
        return
    updated_keys_df = updates_df.select(*key_cols)
    if sum(key_bytes_by_partition.values()) <= broadcast_limit_bytes:
        updated_keys_df = broadcast(updated_keys_df)
    existing_df = txn.read(table).filter(
        col(partition_col).isin(list(key_bytes_by_partition))
    )
    unchanged_df = join_null_safe(existing_df, updated_keys_df, key_cols, "left_anti")
    txn.replace_partitions(
        table,
        rebalance_by_partition(unchanged_df.unionByName(updates_df), partition_col),
        partition_col,
    )


def merge_aggregates(
    txn: Draft, table: str, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge rows into a date-partitioned table of running aggregates, rewriting only the affected partitions.

    ``aggregate`` reduces rows in the table's schema, both existing and new, to one row per key.
    """
    partition_col = txn.partition_column(table)
    df = checkpointed(df.select(txn.schema(table).names))
    if affected_partitions := df.agg(collect_set(partition_col)).first()[0]:
        existing_df = txn.read(table).filter(
            col(partition_col).isin(affected_partitions)
        )
        txn.replace_partitions(
            table,
            rebalance_by_partition(
                aggregate(existing_df.unionByName(df)), partition_col
            ),
            partition_col,
        )
