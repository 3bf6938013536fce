"""Queries that audit provider code changes between consecutive monthly files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardledger.operators import entities, recodes
from wardledger.operators.audit import (
    AUDITED_COLUMNS,
    CODE_REUSED,
    IDENTITY_COLUMNS,
    KeyAudit,
    deduplicate_codes,
    rank_movements_within_identity,
    with_identity_keys,
)
from wardledger.plans.publishing import events_per_file, write_change_report
from wardledger.queries.inputs import read_monthly_rows, create_store
from wardledger.reports import keys
from wardledger.reports.history import build_history_from_files


def _build_audit(spark: SparkSession, data_dir: str) -> KeyAudit:
    return KeyAudit(read_monthly_rows(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's name and parent, normalized for comparison in the audit."""
    return with_identity_keys(read_monthly_rows(spark, data_dir)).select(
        "row_id", *IDENTITY_COLUMNS
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by file and code, keeping the first row."""
    return deduplicate_codes(
        read_monthly_rows(spark, data_dir).select(*AUDITED_COLUMNS)
    )


def keys_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes present in both files of each consecutive pair."""
    return _build_audit(spark, data_dir).retained()


def keys_gone_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose code appears in only one file of a consecutive pair, including recodes."""
    movements = _build_audit(spark, data_dir).movements()
    return movements.select(
        "previous_month",
        "current_month",
        "is_gone",
        "org_code",
        "org_name",
        "parent_org",
    )


def rank_within_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dropped codes and the new codes within each identity, in file order."""
    ranked = rank_movements_within_identity(_build_audit(spark, data_dir).movements())
    return ranked.select(
        "current_month", *IDENTITY_COLUMNS, "is_gone", "org_code", "place"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained, changed, dropped and new codes for each pair of consecutive files."""
    return _build_audit(spark, data_dir).pair_counts()


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dropped and new codes by identity to show one-to-one recodes, mergers and splits."""
    return _build_audit(spark, data_dir).identity_groups()


def audit_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained codes whose name or parent changed."""
    return _build_audit(spark, data_dir).renamed()


def audit_recoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers whose code changed while their name and parent stayed the same."""
    return _build_audit(spark, data_dir).recoded()


def audit_recoded_ambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recodes where multiple codes share one identity."""
    return _build_audit(spark, data_dir).ambiguous_recodes()


def audit_added_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added and removed codes, excluding recodes."""
    return _build_audit(spark, data_dir).added_and_removed()


def audit_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added codes, excluding recodes."""
    return _build_audit(spark, data_dir).added()


def audit_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return removed codes, excluding recodes."""
    return _build_audit(spark, data_dir).removed()


def audit_reappeared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return removed codes that reappeared, with the length of their absence."""
    return _build_audit(spark, data_dir).reappeared()


def audit_code_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return removed codes that reappeared with a different identity."""
    return audit_reappeared(spark, data_dir).filter(col("status") == CODE_REUSED)


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each of the five audit categories."""
    return _build_audit(spark, data_dir).summary()


def change_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change report for the monthly files and count the stored events by file and status."""
    store = create_store(spark)
    write_change_report(store, _build_audit(spark, data_dir))
    return events_per_file(store.snapshot())


def presence_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each code's presence: the files it appears in, its consecutive runs and its longest gap."""
    return keys.summarize_code_presence(read_monthly_rows(spark, data_dir))


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that differ only in case or trailing spaces, and where each variant occurs."""
    return keys.find_code_variants(read_monthly_rows(spark, data_dir))


def business_key_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness and stability of three candidate business keys."""
    return keys.measure_key_stability(read_monthly_rows(spark, data_dir))


def parent_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count provider transfers between parents for each pair of consecutive files."""
    return keys.count_parent_transfers(_build_audit(spark, data_dir))


def audit_dimension_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file and code where the audit and the provider dimension disagree, with the reason."""
    return keys.find_disagreements(
        _build_audit(spark, data_dir),
        build_history_from_files(read_monthly_rows(spark, data_dir)),
    )


def delayed_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recodes whose new code appeared only after a reporting gap."""
    return recodes.find_delayed_recodes(_build_audit(spark, data_dir))


def fuzzy_recode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match removed and added providers that share a parent and whose names have an edit distance of 1 or 2."""
    return recodes.find_fuzzy_recodes(_build_audit(spark, data_dir))


def recode_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each recoded code to its final successor."""
    return recodes.resolve_final_successors(_build_audit(spark, data_dir))


def provider_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one entity ID to all codes that have belonged to the same provider."""
    return entities.build_entity_clusters(read_monthly_rows(spark, data_dir))


def continuous_provider_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one monthly activity series per provider, continuous across code changes."""
    return entities.build_entity_series(read_monthly_rows(spark, data_dir))


def parent_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the final successor of each dissolved parent organization."""
    return entities.find_successor_parents(read_monthly_rows(spark, data_dir))
