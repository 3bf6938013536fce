"""Tests for importing, repairing, rolling back and restoring dimensions. The corrupt data is synthetic."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    HALF_YEAR,
    HALF_YEAR_HISTORY,
    SPAN_COLUMNS,
    build_provider_dimension,
    select_half_year_months,
    month,
    build_monthly_rows,
    span,
    staged_rows,
    table,
)
from tests.compare import assert_rows_equal, collect_rows
from wardledger import schema
from wardledger.operators.versions import repair_spans, find_span_violations
from wardledger.plans import dimensions, facts, upkeep
from wardledger.plans.warehouse import DIM_DATE, DIM_PROVIDER, FACTS, STAGING


def version(code, start_month, end_month, name="Ash"):
    return span(code, "N", name, start_month, end_month, "New provider", start_month)


def test_repair_leaves_only_empty_span_violations_and_unblocks_merge(spark, warehouse):
    corrupt_versions = [
        version("A1", 1, None),
        version("a1 ", 3, None),
        version("A1", 3, None),
        version("B1", 4, 2),
    ]
    staged_df = staged_rows(spark, 5, [("A1", "N", "Ash")])
    warehouse.import_tables(
        {
            DIM_PROVIDER: build_provider_dimension(spark, corrupt_versions),
            STAGING: staged_df,
        }
    )
    assert dimensions.merge_staged(warehouse).verdict == "two_current_versions"

    upkeep.repair_providers(warehouse)
    repaired_versions = [
        version("A1", 1, 3),
        version("a1 ", 3, 3),
        version("A1", 3, None),
        version("B1", 4, 4),
    ]
    assert_rows_equal(
        warehouse.read(DIM_PROVIDER), build_provider_dimension(spark, repaired_versions)
    )
    violations_df = find_span_violations(warehouse.read(DIM_PROVIDER))
    assert_rows_equal(
        violations_df.select("provider_key", "problem"), [(2, "empty"), (4, "empty")]
    )
    assert dimensions.merge_staged(warehouse).ok


def test_repair_leaves_valid_history_unchanged(spark):
    valid_df = build_provider_dimension(spark, HALF_YEAR_HISTORY)
    assert_rows_equal(repair_spans(valid_df), valid_df)


def test_incorrect_month_can_be_rolled_back_and_reloaded(spark, warehouse):
    incorrect_june = [("A01", "S", "Alder"), ("Z01", "S", "Stray")]
    facts.backfill_facts(
        warehouse, build_monthly_rows(spark, HALF_YEAR | {6: incorrect_june})
    )
    warehouse.import_tables({STAGING: staged_rows(spark, 6, incorrect_june)})

    assert upkeep.roll_back(warehouse) == month(6)
    for table_name in (DIM_DATE, FACTS):
        assert warehouse.read(table_name).agg(F.max("month_start")).first()[0] == month(
            5
        )

    reloaded_batches = dimensions.catch_up(
        warehouse, build_monthly_rows(spark, HALF_YEAR)
    )
    assert [(batch.label, batch.verdict) for batch in reloaded_batches] == [
        ("2025-06", "ok")
    ]
    assert_rows_equal(
        warehouse.read(DIM_PROVIDER).select(*SPAN_COLUMNS), HALF_YEAR_HISTORY
    )


def test_rollback_of_empty_warehouse_returns_none(warehouse):
    assert upkeep.roll_back(warehouse) is None


def test_restore_matches_snapshot_and_does_not_reuse_surrogate_keys(spark, warehouse):
    dimensions.catch_up(
        warehouse, build_monthly_rows(spark, select_half_year_months(1, 2, 3))
    )
    march_snapshot = warehouse.snapshot()
    dimensions.catch_up(warehouse, build_monthly_rows(spark, HALF_YEAR))

    upkeep.restore(warehouse, march_snapshot.version)
    for table_name in (DIM_PROVIDER, DIM_DATE):
        assert_rows_equal(warehouse.read(table_name), march_snapshot.read(table_name))

    dimensions.catch_up(warehouse, build_monthly_rows(spark, HALF_YEAR))
    assert_rows_equal(
        warehouse.read(DIM_PROVIDER).select(*SPAN_COLUMNS), HALF_YEAR_HISTORY
    )
    assert sorted(collect_rows(warehouse.read(DIM_PROVIDER), "provider_key")) == list(
        zip([*range(1, 14), *range(19, 24)])
    )


def test_repair_preserves_month_coverage_and_current_providers_for_any_three_spans(
    spark,
):
    spans = list(product([1, 2, 3], [1, 2, 3, 4, None]))
    corrupt_versions = [
        version(f"C{case_no}", *bounds)
        for case_no, case_spans in enumerate(product(spans, repeat=3))
        for bounds in case_spans
    ]

    def count_month_coverage(versions):
        month_starts = [month(month_no) for month_no in range(1, 6)]
        return Counter(
            (code, month_start)
            for code, _, _, start, end, *_ in versions
            for month_start in month_starts
            if start <= month_start < end
        )

    repaired_versions = collect_rows(
        repair_spans(build_provider_dimension(spark, corrupt_versions)), *SPAN_COLUMNS
    )
    assert len(repaired_versions) == len(corrupt_versions) and count_month_coverage(
        repaired_versions
    ) == dict.fromkeys(count_month_coverage(corrupt_versions), 1)
    assert sorted(row[0] for row in repaired_versions if row[5]) == sorted(
        {row[0] for row in corrupt_versions if row[5]}
    )


def test_compaction_merges_split_versions_and_remaps_fact_keys(spark, warehouse):
    split_versions = [
        version("A1", 1, 3),
        version("A1", 3, 3, "Alder"),
        version("a1", 3, None, "ASH"),
        version("B1", 2, 2),
    ]
    fact_records = (
        {"month_start": month(month_no), "provider_key": key}
        for month_no, key in [(1, 1), (3, 2), (4, 3), (2, 4)]
    )
    warehouse.import_tables(
        {DIM_PROVIDER: build_provider_dimension(spark, split_versions)}
    )
    draft = warehouse.draft()
    draft.replace(FACTS, table(spark, schema.FACTS, fact_records), "month_start")
    warehouse.publish(draft)

    upkeep.compact_providers(warehouse)
    compacted = warehouse.snapshot()
    assert_rows_equal(
        compacted.read(DIM_PROVIDER).select(*SPAN_COLUMNS),
        [span("A1", "N", "Ash", 1, None, "New provider", 3)],
    )
    key_map_df = compacted.read(upkeep.KEY_MAP).select(
        "provider_key", "action", "surviving_key"
    )
    assert_rows_equal(
        key_map_df,
        [(1, "kept", 1), (2, "dropped", 1), (3, "absorbed", 1), (4, "dropped", None)],
    )
    assert_rows_equal(
        compacted.read(FACTS).select(F.month("month_start"), "provider_key"),
        [(1, 1), (3, 1), (4, 1)],
    )
    assert_rows_equal(
        compacted.read(upkeep.ORPHANED_FACTS).select("provider_key"), [(4,)]
    )
    upkeep.compact_providers(warehouse)
    assert warehouse.snapshot().version == compacted.version


def test_late_month_backfill_preserves_published_surrogate_keys(spark, warehouse):
    facts.backfill_facts(
        warehouse, build_monthly_rows(spark, select_half_year_months(1, 2, 4, 5, 6))
    )
    key_columns = "org_code", "valid_from", "provider_key"
    published_keys = {
        (code, start): key
        for code, start, key in collect_rows(warehouse.read(DIM_PROVIDER), *key_columns)
    }
    df = build_monthly_rows(spark, HALF_YEAR | {0: [("A01", "N", None)]})

    assert [
        batch.verdict for batch in facts.backfill_late_months(warehouse, df).batches
    ] == ["bad_rows", "ok"]
    backfilled = warehouse.snapshot()
    assert_rows_equal(
        backfilled.read(DIM_PROVIDER).select(*SPAN_COLUMNS), HALF_YEAR_HISTORY
    )
    for code, start, key in collect_rows(backfilled.read(DIM_PROVIDER), *key_columns):
        assert (
            key == published_keys[code, start]
            if (code, start) in published_keys
            else key > max(published_keys.values())
        )
    joined_df = (
        backfilled.read(FACTS)
        .filter("org_code = 'B01'")
        .join(backfilled.read(DIM_PROVIDER), "provider_key")
    )
    assert_rows_equal(
        joined_df.select(F.month("month_start"), F.month("valid_from")),
        enumerate([1, 1, 3, 3, 5, 5], 1),
    )
    assert (backfilled.read(DIM_DATE).count(), backfilled.read(FACTS).count()) == (
        6,
        sum(map(len, HALF_YEAR.values())),
    )
    facts.backfill_late_months(warehouse, df)
    assert warehouse.snapshot().version == backfilled.version
