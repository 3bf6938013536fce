"""Tests for the streaming jobs. Each run restarts from the state persisted by the previous run."""

import os
import time
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    HALF_YEAR,
    HALF_YEAR_HISTORY,
    SPAN_COLUMNS,
    file_name,
    select_half_year_months,
    label,
    month,
    build_monthly_rows,
    table,
    write_monthly_files,
)
from tests.compare import assert_rows_equal
from wardledger import schema
from wardledger.operators.audit import KeyAudit
from wardledger.plans.progress import Progress
from wardledger.plans.warehouse import DIM_DATE, DIM_PROVIDER
from wardledger.reports.activity import aggregate_by_parent_month
from wardledger.sources.store import Store
from wardledger.streaming import loading, monitoring, revisions
from wardledger.streaming.runner import read_parquet_stream


def backdate_files(paths, days):
    timestamp = time.time() - days * 24 * 3600
    for path in paths:
        os.utime(path, (timestamp, timestamp))


def get_rejections(store):
    return Progress(store.snapshot()).as_table(store.spark).select("source", "verdict")


class LandingZone:
    """A streaming source folder with one subfolder per delivery, each backdated 60 days more than the previous one."""

    def __init__(self, spark, folder, source_schema):
        self.spark, self.folder = spark, folder
        self.stream = read_parquet_stream(spark, str(folder), source_schema)

    def deliver(self, df):
        delivery_no = len(list(self.folder.iterdir()))
        df.coalesce(2).write.parquet(str(self.folder / str(delivery_no)))
        backdate_files((self.folder / str(delivery_no)).iterdir(), 60 * delivery_no)

    def run(self, job, store, *deliveries):
        """For each delivery, write the listed months of ``HALF_YEAR`` and then run the job."""
        for month_numbers in deliveries:
            self.deliver(
                build_monthly_rows(self.spark, select_half_year_months(*month_numbers))
            )
            job.catch_up(store)


class CrashingStore(Store):
    """A store that simulates a crash after publishing a micro-batch but before Spark commits it to the checkpoint."""

    def publish(self, draft):
        is_micro_batch = draft.state.get("streams") != self.snapshot().state.get(
            "streams"
        )
        super().publish(draft)
        if is_micro_batch:
            raise InterruptedError


def stop_after_publishing(job, store):
    with pytest.raises(StreamingQueryException):
        job.catch_up(CrashingStore(store.spark, store.path))


def stop_before_publishing(job, store):
    def apply_and_fail(draft, batch_df):
        job.apply(draft, batch_df)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        replace(job, apply=apply_and_fail).catch_up(store)


@pytest.fixture
def files(spark, inbox):
    return LandingZone(spark, inbox, schema.FILE_ROWS)


@pytest.fixture
def feed(spark, inbox):
    return LandingZone(spark, inbox, schema.REVISIONS)


def test_valid_files_are_staged_once_and_invalid_files_are_logged(
    spark, warehouse, inbox
):
    job = loading.build_staging_job(
        spark, write_monthly_files(inbox, select_half_year_months(3))
    )
    job.catch_up(warehouse)
    write_monthly_files(inbox, select_half_year_months(1))
    (inbox / "2025-02 (1).csv").write_text("Period\n")
    (inbox / "notes.txt").write_text("Period\n")
    (inbox / "copy 10:30.csv").write_text("Period\n")
    backdate_files([inbox / file_name(1), inbox / "2025-02 (1).csv"], 60)
    job.catch_up(warehouse)
    (inbox / "2025-04.csv").touch()
    (inbox / "_2.csv").write_text("Period\n")
    job.catch_up(warehouse)

    assert_rows_equal(
        warehouse.read(loading.STAGED_HISTORY).groupBy("report_month").count(),
        [(label(1), 10), (label(3), 8)],
    )
    rejections = [
        ("2025-02 (1).csv", "totals_rows"),
        ("2025-04.csv", "no_period_column"),
    ]
    rejections += [("copy 10:30.csv", "totals_rows"), ("_2.csv", "totals_rows")]
    assert_rows_equal(warehouse.load_log().select("source", "verdict"), rejections)


def test_dimension_job_merges_files_and_rejects_late_file(files, warehouse):
    files.run(
        loading.build_dimension_merge_job(files.stream, warehouse),
        warehouse,
        [2, 1, 3],
        [4, 5, 6, 2],
    )
    assert_rows_equal(
        warehouse.read(DIM_PROVIDER).select(*SPAN_COLUMNS), HALF_YEAR_HISTORY
    )
    assert warehouse.read(DIM_DATE).count() == 6
    rejected_df = warehouse.load_log().filter("verdict != 'ok'")
    assert_rows_equal(
        rejected_df.select("source", "verdict"), [(file_name(2), "older_month")]
    )


@pytest.mark.parametrize("stop", [stop_before_publishing, stop_after_publishing])
def test_absence_alerts_are_emitted_exactly_once_after_restart(
    spark, files, store, stop
):
    job = monitoring.alert_on_absence(files.stream)
    files.deliver(build_monthly_rows(spark, select_half_year_months(1, 2, 3)))
    stop(job, store)
    files.run(job, store, [4, 5, 6, 2])
    assert_rows_equal(get_rejections(store), [(file_name(2), "older_month")])

    alerts = [("d01", 1, 3), ("e01", 2, 4), ("f01", 3, 5), ("f02", 3, 5)]
    expected = [
        (code, month(last_seen_month), month(alert_month))
        for code, last_seen_month, alert_month in alerts
    ]
    assert_rows_equal(store.read(monitoring.ABSENCE_ALERTS.name), expected)


def test_key_tracking_applies_late_files_in_month_order(files, store):
    files.run(monitoring.track_keys(files.stream), store, [6, 1], [2, 3, 4, 5, 6])
    key_records_df = (
        store.read(monitoring.KEY_RECORDS.name)
        .drop("history")
        .filter("org_code IN ('B01', 'J01')")
    )
    assert_rows_equal(
        key_records_df,
        [
            ("B01", 6, file_name(6), "Beech", "S", 2),
            ("J01", 5, file_name(5), "JUNIPER", "S", 0),
        ],
    )


def test_streaming_totals_match_batch_aggregation(spark, files, store):
    files.run(monitoring.total_by_parent(files.stream), store, [5, 2], [1, 2, 3, 4, 6])
    assert_rows_equal(
        store.read(monitoring.PARENT_TOTALS.name),
        aggregate_by_parent_month(build_monthly_rows(spark, HALF_YEAR)),
    )


def test_streaming_audit_matches_batch_audit(spark, files, store):
    job = monitoring.audit_arrivals(files.stream)
    files.deliver(build_monthly_rows(spark, select_half_year_months(1, 2)))
    stop_after_publishing(job, store)
    files.run(job, store, [3], [4, 5, 6, 1])
    assert_rows_equal(get_rejections(store), [(file_name(1), "older_month")])
    for table_name, expected_df in (
        KeyAudit(build_monthly_rows(spark, HALF_YEAR)).report_tables().items()
    ):
        assert_rows_equal(store.read(table_name), expected_df)


def build_revision_messages(spark, *revision_ids):
    """Build January revisions for one provider. Higher IDs have earlier timestamps; ID 3 has a null report month."""
    records = (
        {
            "revision_id": revision_id,
            "revised_at": datetime(2025, 3, 31, 23 - revision_id),
            "report_month": None if revision_id == 3 else label(1),
            "org_code": "A1",
            "att_type1": str(100 + revision_id),
        }
        for revision_id in revision_ids
    )
    return table(spark, schema.REVISIONS, records)


def test_late_arriving_older_revision_does_not_overwrite_latest(spark, feed, store):
    job = revisions.keep_latest_revisions(feed.stream)
    feed.deliver(build_revision_messages(spark, 1, 1))
    stop_after_publishing(job, store)
    feed.deliver(build_revision_messages(spark, 1, 2, 3))
    job.catch_up(store)
    expected_row = (month(1), "A1", datetime(2025, 3, 31, 22), 1, None, 101, 0, 2)
    assert_rows_equal(store.read(revisions.LATEST_REVISIONS.name), [expected_row])


def test_daily_counts_deduplicate_revisions(spark, feed, store):
    job = revisions.count_revisions_by_day(feed.stream)
    feed.deliver(build_revision_messages(spark, 1, 3, 3))
    stop_before_publishing(job, store)
    feed.deliver(build_revision_messages(spark, 1, 2))
    job.catch_up(store)
    daily_counts_df = store.read(revisions.DAILY_REVISIONS.name).drop("revised_month")
    assert_rows_equal(daily_counts_df, [(date(2025, 3, 31), None, 3, 1, 2)])
