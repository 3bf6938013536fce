"""Monitoring tables maintained incrementally from a stream of complete monthly files.

Every file updates nearly every code, so per-code state is stored in a regular table and merged with each
micro-batch in a single shuffle.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lead, lit

from wardledger.functions.months import file_month
from wardledger.functions.text import folded
from wardledger.operators.audit import (
    AUDITED_COLUMNS,
    IDENTITY_COLUMNS,
    KeyAudit,
    deduplicate_codes,
    with_identity_keys,
)
from wardledger.operators.calendar import LoadCalendar
from wardledger.operators.gates import OLDER_MONTH, collect_batches
from wardledger.operators.returns import (
    filter_rows_with_code_and_month,
    list_return_months,
)
from wardledger.plans.progress import Progress
from wardledger.reports.activity import aggregate_by_parent_month
from wardledger.schema import ATTENDANCE_COLUMNS, BREACH_COLUMNS
from wardledger.session import checkpointed, create_local_dataframe, run_concurrently
from wardledger.sources.store import Draft
from wardledger.streaming.runner import StreamJob, TableSpec

KEY_RECORDS = TableSpec(
    "key_records",
    "org_code STRING, file_count INT, last_file STRING, org_name STRING, parent_org STRING,"
    " identity_changes INT, history ARRAY<STRUCT<file_name: STRING, identity: BIGINT>>",
)
LAST_SEEN = TableSpec("last_seen", "code_key STRING, month_start DATE")
ABSENCE_ALERTS = TableSpec(
    "absence_alerts", "code_key STRING, last_seen_month DATE, alert_month DATE"
)
PARENT_TOTALS = TableSpec(
    "parent_month_totals",
    "month_start DATE, parent_key STRING, return_count BIGINT, attendances BIGINT, breaches BIGINT",
    partition_by="month_start",
)
OPEN_AUDIT_ROWS = TableSpec(
    "open_audit_rows",
    "file_name STRING, row_id BIGINT, org_code STRING, parent_org STRING, org_name STRING",
)


def _reject_late_files(txn: Draft, rows: DataFrame) -> None:
    """Record these rows' files as rejected in the load log, because a later file has already been processed."""
    late_files = rows.groupBy("file_name").agg(
        count("*").alias("row_count"), lit(OLDER_MONTH).alias("verdict")
    )
    for batch in collect_batches(
        late_files.withColumn("month_start", file_month("file_name")), "file_name"
    ):
        Progress(txn).record_refusal(batch)


def track_keys(rows: DataFrame) -> StreamJob:
    """Build a job that maintains one record per code: its latest name and parent, and its identity change count.

    Each record stores a 64-bit identity hash per file, so late-arriving files can be inserted in order.
    """

    def process_batch(txn: Draft, batch_df: DataFrame) -> None:
        updates = with_identity_keys(deduplicate_codes(batch_df)).selectExpr(
            "org_code",
            "file_name AS last_file",
            "org_name",
            "parent_org",
            f"array(struct(file_name, xxhash64({', '.join(IDENTITY_COLUMNS)}) AS identity)) AS history",
        )
        records = (
            updates.unionByName(txn.read(KEY_RECORDS.name).select(updates.columns))
            .groupBy("org_code")
            .agg(
                expr("max(struct(last_file, org_name, parent_org)) AS latest"),
                expr(
                    "sort_array(array_distinct(flatten(collect_list(history)))) AS history"
                ),
            )
            .selectExpr(
                "org_code",
                "latest.*",
                "history",
                "size(history) AS file_count",
                "size(filter(history, (now, i) -> now.identity != get(history, i - 1).identity)) AS identity_changes",
            )
        )
        txn.replace(KEY_RECORDS.name, records)

    return StreamJob(
        "track_keys", rows.select(*AUDITED_COLUMNS), process_batch, [KEY_RECORDS]
    )


def alert_on_absence(rows: DataFrame) -> StreamJob:
    """Build a job that raises one alert each time a code is absent beyond its one-month grace period.

    Late-arriving files are logged as rejected.
    """

    def process_batch(txn: Draft, batch_df: DataFrame) -> None:
        watermark = date.fromisoformat(
            txn.state.get("watched_until", date.min.isoformat())
        )
        batch_months = list_return_months(batch_df)
        new_months = [month for month in batch_months if month > watermark]
        if new_months != batch_months:
            _reject_late_files(
                txn, batch_df.filter(file_month("file_name") <= lit(watermark))
            )
        if not new_months:
            return
        new_rows = filter_rows_with_code_and_month(batch_df).filter(
            col("month_start") >= lit(new_months[0])
        )
        code_months = new_rows.select(
            folded("org_code").alias("code_key"), "month_start"
        ).distinct()

        calendar = LoadCalendar(new_months)
        next_seen = lead("month_start").over(
            Window.partitionBy("code_key").orderBy("month_start")
        )
        gaps = checkpointed(
            code_months.unionByName(txn.read(LAST_SEEN.name))
            .withColumns(
                {
                    "next_seen": next_seen,
                    "alert_month": calendar.month_of(
                        calendar.expiring_load("month_start")
                    ),
                }
            )
            .filter("next_seen IS NULL OR alert_month < next_seen")
        )
        alerts = gaps.filter("alert_month IS NOT NULL").withColumnRenamed(
            "month_start", "last_seen_month"
        )
        txn.append(ABSENCE_ALERTS.name, alerts)
        # Evict alerted codes from the state table until they reappear.
        txn.replace(LAST_SEEN.name, gaps.filter("alert_month IS NULL"))
        txn.state["watched_until"] = new_months[-1].isoformat()

    stream_df = rows.select("file_name", "period", "org_code")
    return StreamJob(
        "alert_on_absence", stream_df, process_batch, [LAST_SEEN, ABSENCE_ALERTS]
    )


def total_by_parent(rows: DataFrame) -> StreamJob:
    """Build a job that aggregates attendances and breaches by month and parent.

    Each file overwrites only its own month's partition.
    """

    def process_batch(txn: Draft, batch_df: DataFrame) -> None:
        txn.replace_partitions(
            PARENT_TOTALS.name,
            aggregate_by_parent_month(batch_df),
            PARENT_TOTALS.partition_by,
        )

    stream_df = rows.select(
        "row_id",
        "file_name",
        "period",
        "org_code",
        "parent_org",
        *ATTENDANCE_COLUMNS,
        *BREACH_COLUMNS,
    )
    return StreamJob("total_by_parent", stream_df, process_batch, [PARENT_TOTALS])


def audit_arrivals(rows: DataFrame) -> StreamJob:
    """Build a job that appends the events finalized by each file to the change report.

    Late-arriving files are logged as rejected.
    """

    def process_batch(txn: Draft, batch_df: DataFrame) -> None:
        audited_files = txn.state.get("audited_files", [])
        last_audited = max(audited_files, default="")
        batch_files = sorted(
            row.file_name for row in batch_df.select("file_name").distinct().collect()
        )
        if late_files := [name for name in batch_files if name <= last_audited]:
            _reject_late_files(txn, batch_df.filter(col("file_name") <= last_audited))

        file_names = audited_files + batch_files[len(late_files) :]
        audit = KeyAudit(
            batch_df.filter(col("file_name") > last_audited).unionByName(
                txn.read(OPEN_AUDIT_ROWS.name)
            ),
            create_local_dataframe(txn.spark, zip(file_names), "file_name STRING"),
            last_audited,
        )
        writes = [
            partial(txn.append, table, events)
            for table, events in audit.report_tables().items()
        ]
        run_concurrently(
            txn.spark,
            [*writes, partial(txn.replace, OPEN_AUDIT_ROWS.name, audit.open_rows())],
        )
        txn.state["audited_files"] = file_names

    return StreamJob(
        "audit_arrivals",
        rows.select(*AUDITED_COLUMNS),
        process_batch,
        [OPEN_AUDIT_ROWS],
    )
