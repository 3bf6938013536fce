"""Jobs that load the fact table and apply late corrections to the stored figures."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardledger import schema
from wardledger.functions.months import file_month
from wardledger.operators.calendar import build_missing_month_rows, list_months
from wardledger.operators.facts import (
    check_fact_integrity,
    build_fact_rows,
    assign_provider_keys,
)
from wardledger.operators.gates import Batch, collect_batches, validate_loads
from wardledger.operators.returns import drop_totals
from wardledger.operators.revisions import (
    RETURN_KEY,
    build_figure_updates,
    is_valid_revision,
    build_original_figures,
)
from wardledger.operators.scd2 import (
    ProviderMerge,
    current_versions,
    with_published_keys,
)
from wardledger.plans.dimensions import prepare_rebuild, prepare_staged_merge
from wardledger.plans.progress import Progress
from wardledger.plans.upsert import rebalance_by_partition, upsert
from wardledger.plans.warehouse import DIM_DATE, DIM_PROVIDER, FACTS, STAGING, Warehouse
from wardledger.session import create_local_dataframe
from wardledger.sources.csv_files import CSV_SUFFIX
from wardledger.sources.store import Draft, Store

log = logging.getLogger(__name__)

FIGURES = "monthly_figures"
IGNORED_REVISIONS = "ignored_revisions"


class OrphanFactsError(RuntimeError):
    """Raised when facts reference a provider version or month that is missing from the dimensions."""


@dataclass(frozen=True)
class FactLoadResult:
    """Validation results for a load's batches, with counts of what was written for the accepted ones."""

    batches: Sequence[Batch]
    facts: int = 0
    untyped_values: int = 0


def _write_facts(
    txn: Draft, facts: DataFrame, batches: Sequence[Batch]
) -> FactLoadResult:
    """Overwrite the months' fact partitions and check referential integrity against the transaction's dimensions."""
    txn.replace_partitions(FACTS, facts, "month_start")
    written_df = txn.read(FACTS).filter(
        col("month_start").isin([batch.month for batch in batches if batch.ok])
    )
    counts = check_fact_integrity(
        written_df, txn.read(DIM_PROVIDER), txn.read(DIM_DATE)
    ).first()
    if counts.orphans:
        raise OrphanFactsError(
            f"{counts.orphans} facts find no provider version or month; nothing was published."
        )
    log.info(
        "Loaded %d facts; %d values could not be typed",
        counts.facts,
        counts.untyped_values,
    )
    return FactLoadResult(batches, counts.facts, counts.untyped_values)


def _get_accepted_rows(rows: DataFrame, files: Sequence[Batch]) -> DataFrame:
    """Return the provider rows of the accepted files, with ``month_start`` added."""
    providers_df = drop_totals(rows).filter(
        col("file_name").isin([file.source for file in files if file.ok])
    )
    return providers_df.withColumn("month_start", file_month("file_name"))


def load_staged_facts(warehouse: Warehouse) -> FactLoadResult:
    """Merge the staged month into the dimensions and overwrite that month's facts, in one commit."""
    txn = warehouse.draft()
    txn.create(FACTS, schema.FACTS, "month_start")
    batch = prepare_staged_merge(warehouse, txn)
    result = FactLoadResult([batch])
    if batch.ok:
        staged_df = txn.read(STAGING).withColumn("month_start", lit(batch.month))
        versions_df = current_versions(txn.read(DIM_PROVIDER))
        facts_df = build_fact_rows(
            staged_df, versions_df, by_span=False, compare=warehouse.rules.compare
        )
        result = _write_facts(txn, facts_df, [batch])
    warehouse.publish(txn)
    return result


def backfill_facts(warehouse: Warehouse, rows: DataFrame) -> FactLoadResult:
    """Rebuild both dimensions and all facts from the monthly files, in one commit."""
    txn = warehouse.draft()
    files = prepare_rebuild(warehouse, txn, rows)
    facts_df = build_fact_rows(
        _get_accepted_rows(rows, files),
        txn.read(DIM_PROVIDER),
        by_span=True,
        compare=warehouse.rules.compare,
    )
    result = _write_facts(txn, rebalance_by_partition(facts_df, "month_start"), files)
    warehouse.publish(txn)
    return result


def backfill_late_months(warehouse: Warehouse, rows: DataFrame) -> FactLoadResult:
    """Backfill missing months earlier than the latest into both dimensions and the facts, in one commit.

    ``rows`` must hold the late files and those of all loaded months, or LookupError is raised. Retained versions keep
    their keys, and facts before the first late month are unchanged. A late file that fails validation stays rejected.
    """
    txn = warehouse.draft()
    loaded_sources = {
        f"{month:%Y-%m}{CSV_SUFFIX}" for month in list_months(txn.read(DIM_DATE))
    }
    rows = rows.filter(col("file_name") <= max(loaded_sources, default=""))
    files = collect_batches(validate_loads(rows, warehouse.rules.compare), "file_name")
    late_files = [file for file in files if file.source not in loaded_sources]

    result = FactLoadResult(late_files)
    progress = Progress(txn)
    if any(file.ok for file in late_files):
        if missing_sources := loaded_sources - {
            file.source for file in files if file.ok
        }:
            raise LookupError(
                f"The history cannot be worked out without sound rows of {', '.join(sorted(missing_sources))}."
            )
        result = _merge_late_months(warehouse, txn, rows, files, late_files)
    for file in late_files:
        (progress.record_backfill if file.ok else progress.record_refusal)(file)
    warehouse.publish(txn)
    return result


def _merge_late_months(
    warehouse: Warehouse,
    txn: Draft,
    rows: DataFrame,
    files: Sequence[Batch],
    late_files: Sequence[Batch],
) -> FactLoadResult:
    compare = warehouse.rules.compare
    late_months = [file.month for file in late_files if file.ok]
    spans_df = ProviderMerge(
        drop_totals(rows), "file_name", files, rules=warehouse.rules
    ).spans()
    history_df = with_published_keys(
        spans_df, txn.read(DIM_PROVIDER), Progress(txn).highest_key, compare
    )
    txn.replace(DIM_PROVIDER, history_df)
    months_df = create_local_dataframe(txn.spark, zip(late_months), "month_start DATE")
    txn.append(DIM_DATE, build_missing_month_rows(txn.read(DIM_DATE), months_df))
    warehouse.inspect_dimensions(txn)

    txn.create(FACTS, schema.FACTS, "month_start")
    first_late_month = min(late_months)
    versions_df = txn.read(DIM_PROVIDER)
    existing_df = txn.read(FACTS).filter(col("month_start") > lit(first_late_month))
    facts_df = build_fact_rows(
        _get_accepted_rows(rows, late_files), versions_df, by_span=True, compare=compare
    )
    facts_df = facts_df.unionByName(
        assign_provider_keys(existing_df, versions_df, by_span=True, compare=compare)
    )
    affected_files = [
        file for file in files if file.ok and file.month >= first_late_month
    ]
    return replace(
        _write_facts(
            txn, rebalance_by_partition(facts_df, "month_start"), affected_files
        ),
        batches=late_files,
    )


def store_figures(store: Store, rows: DataFrame) -> None:
    """Overwrite the stored figures with the typed returns from the monthly files."""
    txn = store.draft()
    txn.replace(
        FIGURES,
        rebalance_by_partition(build_original_figures(rows), "month_start"),
        "month_start",
    )
    store.publish(txn)


def merge_revisions(store: Store, revisions: DataFrame) -> None:
    """Upsert late corrections into the stored figures and quarantine the invalid ones.

    The feed can be split into any batches and delivered in any order, and any batch can be replayed.
    """
    txn = store.draft()
    upsert(
        txn,
        FIGURES,
        build_figure_updates(txn.read(FIGURES), revisions),
        RETURN_KEY,
        "month_start",
    )

    txn.create(IGNORED_REVISIONS, revisions.schema)
    invalid_df = revisions.filter(~is_valid_revision()).unionByName(
        txn.read(IGNORED_REVISIONS)
    )
    txn.replace(IGNORED_REVISIONS, invalid_df.distinct())
    store.publish(txn)
