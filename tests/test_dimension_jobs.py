"""Tests for the dimension load jobs: rejections, reruns and crash recovery."""

import os

import pytest

from tests.builders import (
    HALF_YEAR,
    HALF_YEAR_HISTORY,
    SPAN_COLUMNS,
    build_batch_rows,
    file_name,
    select_half_year_months,
    label,
    month,
    build_monthly_rows,
    span,
    staged_rows,
    write_monthly_files,
)
from tests.compare import assert_rows_equal, collect_rows
from wardledger.functions.text import exact
from wardledger.operators.scd2 import MergeRules
from wardledger.plans import dimensions
from wardledger.plans.merging import prepare_incremental_merges
from wardledger.plans.refusals import read_rejection_evidence
from wardledger.plans.warehouse import (
    DIM_DATE,
    DIM_PROVIDER,
    STAGING,
    OtherRulesError,
    Warehouse,
)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class CrashingWarehouse(Warehouse):
    """A warehouse that crashes just before publishing the given version."""

    def __init__(self, warehouse, stop_before):
        super().__init__(warehouse.spark, warehouse.path)
        self.stop_before = stop_before

    def publish(self, draft):
        if draft.version + 1 == self.stop_before:
            raise SimulatedCrash
        super().publish(draft)


def assert_dimensions(tables, expected_spans, expected_months):
    assert_rows_equal(tables.read(DIM_PROVIDER).select(*SPAN_COLUMNS), expected_spans)
    assert_rows_equal(
        tables.read(DIM_DATE).select("month_start"), zip(map(month, expected_months))
    )


def get_provider_keys(warehouse):
    return set(
        collect_rows(
            warehouse.read(DIM_PROVIDER),
            "provider_key",
            "org_code",
            "valid_from",
            "load_timestamp",
        )
    )


def merge_month(warehouse, month_number, providers):
    warehouse.import_tables(
        {STAGING: staged_rows(warehouse.spark, month_number, providers)}
    )
    return dimensions.merge_staged(warehouse)


def test_invalid_staging_table_leaves_dimensions_unchanged(warehouse):
    ash = ("A1", "N", "Ash")
    beech = ("B1", "N", "Beech")
    merge_month(warehouse, 2, [ash])
    invalid_batches = [
        (3, [], "empty_staging"),
        (3, [ash, (*beech, {"report_month": None})], "month_values"),
        (3, [(*beech, {"report_month": "2025-13"})], "bad_month"),
        (3, [beech, ("b1 ", "N", "Beech")], "repeated_codes"),
        (3, [beech, ("C1", "N", None)], "bad_rows"),
        (1, [beech], "older_month"),
    ]
    for month_number, providers, verdict in invalid_batches:
        assert merge_month(warehouse, month_number, providers).verdict == verdict
    assert_dimensions(warehouse, [span(*ash, 2, None, "New provider", 2)], [2])
    assert_rows_equal(
        warehouse.load_log().select("verdict"),
        zip(["ok", *(verdict for *_, verdict in invalid_batches)]),
    )
    assert_rows_equal(
        read_rejection_evidence(warehouse).select("reason", "found", "occurrences"),
        [
            ("empty_staging", None, 0),
            ("month_values", label(3), 1),
            ("month_values", None, 1),
            ("bad_month", "2025-13", 1),
            ("repeated_codes", "b1", 2),
            ("bad_rows", "Org name", 1),
            ("older_month", None, 0),
        ],
    )


def test_latest_month_can_be_reloaded_unchanged_or_corrected(warehouse):
    for name in ("Kelp", "Kelp", "Kale"):
        assert merge_month(warehouse, 5, [("K1", "N", name)]).ok
    spans = [
        span("K1", "N", "Kelp", 5, 5, "New provider", 5),
        span("K1", "N", "Kale", 5, None, "Attribute change", 5),
    ]
    assert_dimensions(warehouse, spans, [5])
    merge_counts = collect_rows(
        warehouse.load_log(), "new_inserted", "changed_opened", "last_seen_updated"
    )
    assert merge_counts == [(1, 0, 0), (0, 0, 0), (0, 1, 0)]
    assert collect_rows(warehouse.load_log(), "first_key", "last_key") == [
        (1, 1),
        (None, None),
        (2, 2),
    ]


def test_load_folder_publishes_each_month_and_resumes_after_crash(warehouse, inbox):
    folder = write_monthly_files(inbox, HALF_YEAR)
    with pytest.raises(SimulatedCrash):
        dimensions.load_folder(CrashingWarehouse(warehouse, stop_before=4), folder)
    assert_rows_equal(warehouse.read(DIM_DATE).select("month_number"), zip([1, 2, 3]))
    assert_rows_equal(
        warehouse.read(STAGING).select("report_month").distinct(), [(label(3),)]
    )
    published_keys = get_provider_keys(warehouse)
    assert len(published_keys) == 13

    resumed_batches = dimensions.load_folder(warehouse, folder)
    assert [batch.source for batch in resumed_batches] == [
        file_name(4),
        file_name(5),
        file_name(6),
    ]
    assert_dimensions(warehouse, HALF_YEAR_HISTORY, HALF_YEAR)
    assert published_keys < get_provider_keys(warehouse)
    assert dimensions.load_folder(warehouse, folder) == []
    assert warehouse.snapshot().version == 6
    assert len(warehouse.read(DIM_PROVIDER).inputFiles()) == len(
        warehouse.snapshot().folders(DIM_PROVIDER)
    )


def test_rejected_month_is_treated_as_not_loaded_and_rerun_is_idempotent(
    warehouse, inbox
):
    dale = ("D1", "S", "Dale")
    elm = ("E1", "S", "Elm")
    folder = write_monthly_files(inbox, {1: [dale, elm], 2: [elm, elm], 4: [dale]})
    (inbox / file_name(3)).write_text("Period\n")
    verdicts = [batch.verdict for batch in dimensions.load_folder(warehouse, folder)]
    assert verdicts == ["ok", "repeated_codes", "totals_rows", "ok"]
    spans = [
        span(*dale, 1, None, "New provider", 4),
        span(*elm, 1, 4, "New provider", 1),
    ]
    assert_dimensions(warehouse, spans, [1, 4])

    version = warehouse.snapshot().version
    dimensions.load_folder(warehouse, folder)
    assert warehouse.snapshot().version == version


def test_load_folder_skips_month_already_merged_from_staging(warehouse, inbox):
    merge_month(warehouse, 1, HALF_YEAR[1])
    loaded_batches = dimensions.load_folder(
        warehouse, write_monthly_files(inbox, select_half_year_months(1, 2))
    )
    assert [batch.source for batch in loaded_batches] == [file_name(2)]

    assert (
        dimensions.load_folder(
            Warehouse(warehouse.spark, warehouse.path, "up_to_date"), str(inbox)
        )
        == []
    )
    assert warehouse.spark.table("up_to_date.dim_date").count() == 2


@pytest.mark.parametrize("stop_before", [2, 4, 7])
def test_apply_batches_recovers_to_same_state_from_any_crash_point(
    spark, warehouse, stop_before
):
    batches_df = build_batch_rows(
        spark,
        [
            (month_number, HALF_YEAR[month_number])
            for month_number in (1, 2, 2, 3, 1, 4, 5, 6)
        ],
    )
    with pytest.raises(SimulatedCrash):
        dimensions.apply_batches(CrashingWarehouse(warehouse, stop_before), batches_df)
    published_keys = get_provider_keys(warehouse)

    dimensions.apply_batches(Warehouse(spark, warehouse.path), batches_df)
    assert_dimensions(warehouse, HALF_YEAR_HISTORY, HALF_YEAR)
    assert published_keys < get_provider_keys(warehouse)
    assert sorted(key for key, *_ in get_provider_keys(warehouse)) == list(range(1, 19))
    assert collect_rows(warehouse.load_log(), "source", "verdict") == [
        (str(batch_id), "older_month" if batch_id == 5 else "ok")
        for batch_id in range(1, 9)
    ]


def test_long_backlog_is_merged_in_multiple_passes(spark, warehouse):
    batches_df = build_batch_rows(spark, HALF_YEAR.items())
    draft = warehouse.draft()
    batches = dimensions.list_pending_batches(warehouse, batches_df)
    assert (
        list(
            prepare_incremental_merges(
                warehouse, draft, batches_df, "batch_id", batches, per_pass=4
            )
        )
        == batches
    )
    assert_dimensions(draft, HALF_YEAR_HISTORY, HALF_YEAR)
    assert warehouse.snapshot().tables == []


def test_catch_up_processes_backlog_incrementally(spark, warehouse):
    warehouse.import_tables({STAGING: staged_rows(spark, 1, HALF_YEAR[1])})
    dimensions.catch_up(
        warehouse, build_monthly_rows(spark, select_half_year_months(2, 3))
    )
    published_keys = get_provider_keys(warehouse)

    merged_batches = dimensions.catch_up(
        warehouse, build_monthly_rows(spark, select_half_year_months(2, 3, 4, 5, 6))
    )
    assert [batch.label for batch in merged_batches] == [label(4), label(5), label(6)]
    assert_dimensions(warehouse, HALF_YEAR_HISTORY, HALF_YEAR)
    assert published_keys < get_provider_keys(warehouse)


def test_rebuild_applies_late_month_in_order_without_reusing_surrogate_keys(
    spark, warehouse
):
    dimensions.catch_up(
        warehouse, build_monthly_rows(spark, select_half_year_months(1, 2, 4, 5, 6))
    )
    max_key = max(get_provider_keys(warehouse))[0]
    returns_df = build_monthly_rows(spark, HALF_YEAR)
    assert [batch.verdict for batch in dimensions.catch_up(warehouse, returns_df)] == [
        "older_month"
    ]

    dimensions.rebuild(warehouse, returns_df)
    assert_dimensions(warehouse, HALF_YEAR_HISTORY, HALF_YEAR)
    assert min(get_provider_keys(warehouse))[0] > max_key


def test_changing_merge_rules_after_set_up_raises(spark, warehouse):
    warehouse.set_up()
    with pytest.raises(OtherRulesError):
        dimensions.merge_staged(
            Warehouse(spark, warehouse.path, rules=MergeRules(compare=exact))
        )


def test_catalog_reflects_each_publish_and_repeated_set_up_preserves_history(
    spark, tmp_path
):
    warehouse = Warehouse(
        spark, str(tmp_path / "the team's warehouse"), database="emergency_care"
    )

    def get_row_counts():
        table_names = ("staging", "staging_provider", "dim_provider", "dim_date")
        return [spark.table(f"emergency_care.{name}").count() for name in table_names]

    warehouse.set_up()
    assert get_row_counts() == [0, 0, 0, 0]
    merge_month(warehouse, 1, HALF_YEAR[1])
    merge_month(warehouse, 2, HALF_YEAR[2])
    assert get_row_counts() == [8, 8, 10, 2]
    warehouse.set_up()
    assert get_row_counts() == [0, 0, 10, 2]


def test_load_folder_merges_corrected_latest_file_and_rejects_modified_older_file(
    warehouse, inbox
):
    ash = ("A1", "N", "Ash")
    elm = ("E1", "N", "Elm")
    alder = ("A1", "N", "Alder")
    dimensions.load_folder(
        warehouse,
        write_monthly_files(inbox, {1: [ash, elm], 2: [ash, elm], 3: [ash, elm]}),
    )
    published_keys = get_provider_keys(warehouse)
    original_stat = (inbox / file_name(3)).stat()
    write_monthly_files(inbox, {1: [elm, ash], 2: [alder], 3: [alder, elm]})
    os.utime(
        inbox / file_name(3), ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    dimensions.load_folder(warehouse, str(inbox))

    assert collect_rows(warehouse.deliveries().drop("verdict"))[3:] == [
        (file_name(1), "unchanged", 0, 0, 0),
        (file_name(2), "older_month", 0, 0, 0),
        (file_name(3), "corrected", 1, 1, 1),
    ]
    spans = [
        span(*ash, 1, 3, "New provider", 3),
        span(*alder, 3, None, "Attribute change", 3),
    ]
    assert_dimensions(
        warehouse, [*spans, span(*elm, 1, None, "New provider", 3)], [1, 2, 3]
    )
    assert published_keys < get_provider_keys(warehouse)
    version = warehouse.snapshot().version
    dimensions.load_folder(warehouse, str(inbox))
    assert warehouse.snapshot().version == version


def test_dimensions_stay_on_same_snapshot_after_every_catalog_statement(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), database="one_publish")
    merge_month(warehouse, 1, HALF_YEAR[1])
    warehouse.import_tables({STAGING: staged_rows(spark, 2, HALF_YEAR[2])})
    run_sql, observed_months = spark.sql, []
    max_month_sql = "(SELECT max(month({})) FROM one_publish.{})".format

    def run_sql_and_record_months(statement):
        run_sql(statement)
        observed_months.append(
            run_sql(
                f"SELECT {max_month_sql('last_seen_month', DIM_PROVIDER)}, {max_month_sql('month_start', DIM_DATE)}"
            ).first()
        )

    monkeypatch.setattr(spark, "sql", run_sql_and_record_months)
    dimensions.merge_staged(warehouse)
    assert list(dict.fromkeys(observed_months)) == [(1, 1), (2, 2)]
