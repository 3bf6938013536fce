"""Store evidence for rejected batches in the same commit as the rejections themselves."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from wardledger.operators.evidence import EVIDENCE_SCHEMA, with_evidence
from wardledger.operators.gates import Batch
from wardledger.plans.progress import Progress
from wardledger.session import checkpointed, create_local_dataframe
from wardledger.sources.csv_files import CSV_SUFFIX
from wardledger.sources.store import Draft, Store

REJECTION_EVIDENCE = "refusal_evidence"


def store_evidence(
    txn: Draft,
    batches: Iterable[Batch],
    build_evidence: Callable[[DataFrame, list[str]], DataFrame],
) -> None:
    """Overwrite the evidence for each rejection that is not yet logged, so that reruns add no duplicates.

    ``build_evidence`` receives a DataFrame of those rejections and a list of their source names.
    """
    rejected = [
        batch
        for batch in batches
        if not batch.ok and not Progress(txn).has_logged(batch)
    ]
    if not rejected:
        return
    rows = [(batch.source, _claimed_month(batch), batch.verdict) for batch in rejected]
    rejections_df = create_local_dataframe(
        txn.spark, rows, "file_name STRING, claimed_month STRING, reason STRING"
    )
    evidence_df = checkpointed(
        build_evidence(rejections_df, [batch.source for batch in rejected])
    )
    txn.create(REJECTION_EVIDENCE, EVIDENCE_SCHEMA, "file_name")
    txn.replace_partitions(
        REJECTION_EVIDENCE, with_evidence(rejections_df, evidence_df), "file_name"
    )


def clear_evidence(txn: Draft, accepted: Iterable[Batch]) -> None:
    """Drop the rejection evidence for files that have since been resubmitted and accepted."""
    if REJECTION_EVIDENCE in txn.tables:
        txn.drop_partitions(REJECTION_EVIDENCE, [batch.source for batch in accepted])


def read_rejection_evidence(store: Store) -> DataFrame:
    """Return the values that caused each rejected file's latest rejection."""
    snapshot = store.snapshot()
    if REJECTION_EVIDENCE not in snapshot.tables:
        return create_local_dataframe(store.spark, [], EVIDENCE_SCHEMA)
    return snapshot.read(REJECTION_EVIDENCE)


def _claimed_month(batch: Batch) -> str | None:
    return (
        batch.source.removesuffix(CSV_SUFFIX)
        if batch.source.endswith(CSV_SUFFIX)
        else batch.label
    )
