"""Tests for loading facts and applying late-arriving revisions."""

from datetime import datetime

import pytest

from tests.builders import (
    HALF_YEAR,
    build_provider_dimension,
    label,
    month,
    build_monthly_rows,
    staged_rows,
    table,
)
from tests.compare import assert_rows_equal
from wardledger import schema
from wardledger.operators.facts import with_version_attribute
from wardledger.plans import facts
from wardledger.plans.upsert import upsert
from wardledger.plans.warehouse import DIM_PROVIDER, FACTS, STAGING
from wardledger.session import create_local_dataframe


def load_month(warehouse, month_number, providers):
    warehouse.import_tables(
        {STAGING: staged_rows(warehouse.spark, month_number, providers)}
    )
    return facts.load_staged_facts(warehouse)


def test_load_casts_measures_and_overwrites_only_staged_month(warehouse):
    result = load_month(
        warehouse,
        1,
        [
            (
                "A1",
                "N",
                "Ash",
                {"att_type1": "007", "att_type2": "1,2", "att_other": "-"},
            )
        ],
    )
    assert (result.facts, result.untyped_values) == (1, 2)
    load_month(
        warehouse, 2, [("A1", "N", "Ash", {"att_type1": "8"}), ("B1", "N", "Beech")]
    )
    load_month(warehouse, 2, [("a1", "S", "Ash", {"att_type1": "9"})])
    assert_rows_equal(
        warehouse.read(FACTS).select(
            "month_start", "org_code", "provider_key", "att_type1", "att_type2"
        ),
        [(month(1), "A1", 1, 7, None), (month(2), "a1", 3, 9, None)],
    )


def test_rejected_month_loads_no_facts(warehouse):
    result = load_month(warehouse, 1, [("A1", "N", "Ash")] * 2)
    assert ([batch.verdict for batch in result.batches], result.facts) == (
        ["repeated_codes"],
        0,
    )
    assert warehouse.read(FACTS).isEmpty()


def test_orphan_facts_abort_entire_publish(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        facts,
        "current_versions",
        lambda dimension_df: build_provider_dimension(spark, []),
    )
    with pytest.raises(facts.OrphanFactsError):
        load_month(warehouse, 1, [("A1", "N", "Ash")])
    assert FACTS not in warehouse.snapshot().tables
    assert warehouse.read(DIM_PROVIDER).isEmpty()


def test_backfill_joins_facts_to_point_in_time_versions_and_is_idempotent(
    spark, warehouse
):
    for _ in range(2):
        assert (
            facts.backfill_facts(warehouse, build_monthly_rows(spark, HALF_YEAR)).facts
            == 54
        )
    joined_df = with_version_attribute(
        warehouse.read(FACTS), warehouse.read(DIM_PROVIDER), "org_name"
    )
    assert joined_df.count() == 54
    assert_rows_equal(
        joined_df.filter("org_code = 'B01'").selectExpr(
            "month(month_start)", "month(version_from)", "org_name"
        ),
        [
            (1, 1, "Birch"),
            (2, 1, "Birch"),
            (3, 3, "Beech"),
            (4, 3, "Beech"),
            (5, 5, "Beech"),
            (6, 5, "Beech"),
        ],
    )


def make_revision(revision_id, day, month_number, org_code, attendances):
    metadata = {
        "revision_id": revision_id,
        "revised_at": day and datetime(2025, 6, day),
    }
    return metadata | {
        "report_month": month_number and label(month_number),
        "org_code": org_code,
        "att_type1": attendances,
    }


def test_merge_revisions_handles_out_of_order_and_duplicate_revisions(spark, store):
    original = ("A1", "N", "Ash", {"att_type1": "10"})
    facts.store_figures(
        store, build_monthly_rows(spark, {1: [original], 2: [original]})
    )
    newer = [
        make_revision(1, 20, 1, "A1", None),
        make_revision(2, 20, 3, "B1", "30"),
        make_revision(3, 20, None, "A1", "99"),
    ]
    older = [
        make_revision(4, 10, 1, "A1", "11"),
        make_revision(5, None, 1, "A1", "12"),
        make_revision(6, 20, 3, "B1", "31"),
    ]
    for revisions in (newer, older + newer):
        facts.merge_revisions(store, table(spark, schema.REVISIONS, revisions))

    assert_rows_equal(
        store.read(facts.FIGURES).select(
            "month_start", "org_code", "origin", "revision_id", "att_type1"
        ),
        [
            (month(1), "A1", "revised", 1, None),
            (month(2), "A1", "original", None, 10),
            (month(3), "B1", "inserted", 6, 31),
        ],
    )
    assert_rows_equal(store.read(facts.IGNORED_REVISIONS).select("revision_id"), [(3,)])


@pytest.mark.parametrize("limit_bytes", [0, 10_000])
def test_upsert_rewrites_only_affected_partitions(spark, store, limit_bytes):
    def upsert_rows(rows):
        updates_df = create_local_dataframe(
            spark, rows, "day DATE, code STRING, visits INT"
        )
        upsert(draft, "figures", updates_df, ["day", "code"], "day", limit_bytes)

    draft = store.draft()
    upsert_rows([(month(1), "A1", 1), (month(2), "A1", 2), (month(2), None, 3)])
    january_partition, february_partition = draft.folders("figures")
    upsert_rows([(month(2), None, 4), (month(2), "B1", 5)])

    assert january_partition in draft.folders(
        "figures"
    ) and february_partition not in draft.folders("figures")
    assert_rows_equal(
        draft.read("figures").select("code", "visits"),
        [("A1", 1), ("A1", 2), (None, 4), ("B1", 5)],
    )
