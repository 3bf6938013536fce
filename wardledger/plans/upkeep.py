"""Dimension maintenance jobs: import, repair, compaction, rollback and restore."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardledger import schema
from wardledger.operators.calendar import build_missing_month_rows, list_months
from wardledger.operators.compaction import (
    KEPT,
    build_compaction_map,
    apply_compaction_map,
    with_surviving_key,
)
from wardledger.operators.constraints import with_rejection_reason
from wardledger.operators.versions import (
    get_referenced_months,
    repair_spans,
    roll_back_month,
)
from wardledger.plans.progress import Progress
from wardledger.plans.upsert import rebalance_by_partition
from wardledger.plans.warehouse import DIM_DATE, DIM_PROVIDER, FACTS, STAGING, Warehouse
from wardledger.sources.store import Draft

log = logging.getLogger(__name__)

REJECTED_VERSIONS = "rejected_versions"
KEY_MAP = "provider_key_map"
ORPHANED_FACTS = "orphaned_facts"


def import_providers(warehouse: Warehouse, source_df: DataFrame) -> None:
    """Initialise a warehouse from another's provider dimension, quarantining versions that violate a constraint.

    Months referenced by the imported versions are added to the month dimension. Raises ValueError if the warehouse
    has already assigned surrogate keys, since the imported keys could collide with them.
    """
    txn = warehouse.draft()
    if Progress(txn).highest_key:
        raise ValueError(
            f"{warehouse.path} already has provider keys; import into a new warehouse."
        )
    typed_df = source_df.select(
        *(
            col(field.name).cast(field.dataType).alias(field.name)
            for field in schema.DIM_PROVIDER
        )
    )
    validated_df = with_rejection_reason(typed_df, warehouse.rules.compare)
    txn.replace_all(
        {
            DIM_PROVIDER: validated_df.filter("reason IS NULL"),
            REJECTED_VERSIONS: validated_df.filter("reason IS NOT NULL"),
        }
    )
    txn.append(
        DIM_DATE,
        build_missing_month_rows(
            txn.read(DIM_DATE), get_referenced_months(txn.read(DIM_PROVIDER))
        ),
    )
    warehouse.inspect_dimensions(txn)
    warehouse.publish(txn)


def repair_providers(warehouse: Warehouse) -> None:
    """Repair validity ranges and flags so that each code has at most one current version and merges can resume."""
    txn = warehouse.draft()
    txn.replace(
        DIM_PROVIDER, repair_spans(txn.read(DIM_PROVIDER), warehouse.rules.compare)
    )
    warehouse.inspect_dimensions(txn)
    warehouse.publish(txn)


def compact_providers(warehouse: Warehouse) -> None:
    """Drop empty versions, merge redundantly split ones, and commit the mapping from old keys to surviving keys.

    Fact keys are remapped in the same commit. If there is nothing to compact, the previous mapping is kept.
    """
    txn = warehouse.draft()
    providers_df = txn.read(DIM_PROVIDER)
    has_key_map = KEY_MAP in txn.tables
    txn.replace(KEY_MAP, build_compaction_map(providers_df, warehouse.rules.compare))
    key_map_df = txn.read(KEY_MAP)
    if has_key_map and key_map_df.filter(col("action") != KEPT).isEmpty():
        return
    txn.replace(DIM_PROVIDER, apply_compaction_map(providers_df, key_map_df))
    if FACTS in txn.tables:
        _remap_fact_keys(txn, key_map_df)
    warehouse.publish(txn)


def _remap_fact_keys(txn: Draft, key_map_df: DataFrame) -> None:
    """Rewrite the month partitions that reference a removed key. Facts with no surviving key are quarantined."""
    facts_df = with_surviving_key(txn.read(FACTS), key_map_df)
    if months := list_months(
        facts_df.filter("provider_key IS DISTINCT FROM surviving_key")
    ):
        facts_df = facts_df.filter(col("month_start").isin(months))
        txn.append(
            ORPHANED_FACTS,
            facts_df.filter("surviving_key IS NULL").select(schema.FACTS.names),
        )
        remapped_df = facts_df.filter("surviving_key IS NOT NULL").withColumn(
            "provider_key", col("surviving_key")
        )
        txn.replace_partitions(
            FACTS,
            rebalance_by_partition(remapped_df, "month_start"),
            "month_start",
            [*map(date.isoformat, months)],
        )


def roll_back(warehouse: Warehouse) -> date | None:
    """Roll back the latest month in both dimensions and the facts. Return that month, or None if there is none.

    The rollback is derived from the dimensions alone, so it also works on imported history. If the month is
    still staged, staging is truncated so that the next catch-up does not merge it again.
    """
    txn = warehouse.draft()
    months = list_months(txn.read(DIM_DATE))
    if not months:
        return None
    *earlier_months, month = months
    txn.replace_all(
        {
            DIM_PROVIDER: roll_back_month(
                txn.read(DIM_PROVIDER), month, max(earlier_months, default=None)
            ),
            DIM_DATE: txn.read(DIM_DATE).filter(col("month_start") != lit(month)),
        }
    )
    if FACTS in txn.tables:
        txn.drop_partitions(FACTS, [month.isoformat()])
    if not txn.read(STAGING).filter(col("report_month") == f"{month:%Y-%m}").isEmpty():
        txn.point(STAGING, [])
    warehouse.inspect_dimensions(txn)
    Progress(txn).record_rollback(month)
    warehouse.publish(txn)
    log.info("Rolled back %s", f"{month:%Y-%m}")
    return month


def restore(warehouse: Warehouse, version: int) -> None:
    """Restore the tables and the load log to an earlier version, as a new commit. No data is copied."""
    txn = warehouse.draft()
    snapshot = warehouse.snapshot(version)
    txn.revert_tables(snapshot)
    Progress(txn).revert_to(Progress(snapshot))
    warehouse.publish(txn)
    log.info("Restored version %d as version %d", version, txn.version)
