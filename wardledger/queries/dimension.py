"""Queries that inspect the dimensions and preview each step of the staged month's SCD2 merge."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardledger.functions import months
from wardledger.operators import gates, preview, revisions, scd2, versions
from wardledger.operators.calendar import list_months
from wardledger.operators.constraints import repeated_keys
from wardledger.queries.inputs import read_monthly_listing, read_monthly_rows
from wardledger.reports import history
from wardledger.schema import PROVIDER_COLUMNS
from wardledger.sources.tables import read_table

_SPAN_COLUMNS = (
    *PROVIDER_COLUMNS,
    "valid_from",
    "valid_to",
    "is_current",
    "reason_status",
    "last_seen_month",
)


def _read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_provider")


def _list_loaded_months(spark: SparkSession, data_dir: str) -> list[date]:
    return list_months(read_table(spark, data_dir, "dim_date"))


def _build_staged_merge(spark: SparkSession, data_dir: str) -> scd2.ProviderMerge:
    """Build the staged month's merge without writing it. The merge is a no-op if the month fails validation."""
    staged = read_table(spark, data_dir, "staged_month").withColumn(
        "source", lit("staged_month")
    )
    providers = _read_providers(spark, data_dir)
    conflicts = repeated_keys(
        scd2.current_versions(providers), scd2.DEFAULT_RULES.compare("org_code")
    )
    batches = gates.validate_against_dimensions(
        gates.collect_batches(
            gates.validate_batches(staged, "source", limits={}), "source"
        ),
        latest_month=max(_list_loaded_months(spark, data_dir), default=None),
        has_conflicts=not conflicts.isEmpty(),
    )
    return scd2.ProviderMerge(staged, "source", batches, providers)


def last_seen_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count provider versions by last-seen month."""
    return versions.count_by_last_seen_month(_read_providers(spark, data_dir))


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each provider, as stored."""
    return scd2.current_versions(_read_providers(spark, data_dir))


def current_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each provider, with its age and whether it is in its grace month."""
    return versions.describe_current_versions(
        _read_providers(spark, data_dir),
        max(_list_loaded_months(spark, data_dir), default=None),
    )


def provider_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive versions of each provider."""
    return versions.build_change_log(_read_providers(spark, data_dir))


def providers_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers per parent as of each loaded month."""
    return versions.count_providers_per_parent(
        _read_providers(spark, data_dir), _list_loaded_months(spark, data_dir)
    )


def revision_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each late revision to the provider version valid in the month it corrects."""
    return revisions.lookup_revision_versions(
        read_table(spark, data_dir, "revised_returns"), _read_providers(spark, data_dir)
    )


def late_month_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that must change when late-arriving months are backfilled."""
    return history.diff_late_month_history(
        read_monthly_rows(spark, data_dir), read_monthly_listing(spark, data_dir)
    )


def scd2_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge action for each provider, whether or not the staged month passes validation."""
    return preview.plan_actions(
        read_table(spark, data_dir, "staged_month"), _read_providers(spark, data_dir)
    )


def scd2_move_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each of the seven merge steps, per batch."""
    return history.compute_batch_merge_counts(
        read_table(spark, data_dir, "staged_batches")
    )


def scd2_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions whose name or parent differs in the staged month."""
    return (
        _build_staged_merge(spark, data_dir)
        .superseded()
        .select("org_code", "provider_key")
    )


def scd2_close_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed versions, closed as of the staged month."""
    return (
        _build_staged_merge(spark, data_dir)
        .superseded()
        .select("provider_key", *_SPAN_COLUMNS)
    )


def scd2_open_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions the staged month opens for providers whose attributes changed."""
    return (
        _build_staged_merge(spark, data_dir)
        .opened(scd2.ATTRIBUTE_CHANGE)
        .select(*_SPAN_COLUMNS)
    )


def scd2_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions the staged month opens for previously unseen codes."""
    return (
        _build_staged_merge(spark, data_dir)
        .opened(scd2.NEW_PROVIDER)
        .select(*_SPAN_COLUMNS)
    )


def scd2_reopen_reappeared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions the staged month opens for codes that had only closed versions."""
    return (
        _build_staged_merge(spark, data_dir)
        .opened(scd2.REAPPEARED)
        .select(*_SPAN_COLUMNS)
    )


def scd2_expire_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions the staged month expires because their grace month has passed."""
    return (
        _build_staged_merge(spark, data_dir)
        .expired()
        .select("provider_key", *_SPAN_COLUMNS)
    )


def scd2_touch_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unchanged versions whose last-seen month advances to the staged month."""
    return (
        _build_staged_merge(spark, data_dir)
        .confirmed()
        .select("provider_key", *_SPAN_COLUMNS)
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of each version built from the monthly files: consecutive from 1, in month order."""
    keyed_versions = history.build_history_from_files(
        read_monthly_rows(spark, data_dir)
    ).live_versions()
    return keyed_versions.select("provider_key", "org_code", "valid_from")


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provider dimension after the staged month's full merge, without using a warehouse."""
    return _build_staged_merge(spark, data_dir).dimension().drop("load_timestamp")


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each revision's month label into the first day of that month."""
    return read_table(spark, data_dir, "revised_returns").select(
        "revision_id",
        "report_month",
        months.label_month("report_month").alias("month_start"),
    )


def month_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar attributes of each provider version's ``valid_from`` month."""
    return _read_providers(spark, data_dir).select(
        "provider_key", "valid_from", *months.month_attributes("valid_from")
    )


def month_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of months from ``valid_from`` to ``last_seen_month`` for each provider version."""
    return _read_providers(spark, data_dir).select(
        "provider_key",
        months.month_gap("valid_from", "last_seen_month").alias("months_in_use"),
    )
