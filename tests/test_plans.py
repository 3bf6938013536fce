"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from tests.builders import HALF_YEAR, build_monthly_rows, settings
from tests.compare import get_physical_plan
from wardledger.operators.scd2 import current_versions
from wardledger.plans import dimensions
from wardledger.plans.warehouse import DIM_PROVIDER
from wardledger.queries.index import all_queries
from wardledger.reports import keys
from wardledger.reports.activity import build_league_table
from wardledger.session import checkpointed


@pytest.fixture
def plan(spark, data_dirs):
    return lambda query_name: get_physical_plan(
        all_queries()[query_name](spark, data_dirs["small"])
    )


def parse_plan_operators(plan_text):
    """Return the plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stamp_report_month", 0),
        ("conform_snapshot", 0),
        ("period_census", 1),
        ("measure_consistency_check", 1),
        ("keys_retained", 1),
        ("attendance_outliers", 2),
        ("rolling_year_activity", 2),
        ("department_type_summary", 2),
        ("totals_reconciliation", 2),
        ("measure_quality_profile", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs_or_cross_joins(
    plan, name, shuffles
):
    operators = parse_plan_operators(plan(name))
    assert operators.count("Exchange") == shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(operators)
    )


@pytest.mark.parametrize(
    "name", ["dedupe_keep_first", "rolling_year_activity", "like_for_like_growth"]
)
def test_org_codes_are_deduplicated_before_first_shuffle(plan, name):
    operators = parse_plan_operators(plan(name))
    assert operators[operators.index("Exchange") - 1] in (
        "HashAggregate",
        "WindowGroupLimit",
    )


def get_executed_plan(df):
    """Execute the query and return its final adaptive plan."""
    df.collect()
    return get_physical_plan(df, "simple").partition("== Initial Plan ==")[0]


def test_league_table_without_skew_shuffles_once_for_rank_and_once_for_previous_month(
    spark,
):
    measures = {"att_type1": "10", "over4h_type1": "1"}
    returns_df = build_monthly_rows(
        spark,
        {
            month_number: [(*row, measures) for row in providers]
            for month_number, providers in HALF_YEAR.items()
        },
    )
    assert re.findall(
        r" Exchange \w+\((\w+)", get_executed_plan(build_league_table(returns_df))
    ) == ["org_code", "month_start"]


def test_key_stability_shuffles_once_before_per_file_aggregation(spark, monkeypatch):
    captured_plans = []
    monkeypatch.setattr(
        keys,
        "checkpointed",
        lambda df: captured_plans.append(get_physical_plan(df)) or checkpointed(df),
    )
    report_df = keys.measure_key_stability(build_monthly_rows(spark, HALF_YEAR))
    operators = parse_plan_operators(
        "\n".join([*captured_plans, get_physical_plan(report_df)])
    )
    relevant_operators = [
        name for name in operators if name in ("Exchange", "Window", "HashAggregate")
    ]
    assert relevant_operators[:4] == ["Exchange", "Window", "Window", "HashAggregate"]


def test_monthly_top_ten_uses_partial_window_group_limit(plan):
    assert "row_number(), 10, Partial" in plan("long_wait_top_providers")


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    assert "ReadSchema: struct<file_name:string,period:string>" in plan("period_census")
    trend_plan = plan("attendance_trend_fit")
    assert "IsNotNull(org_code)" in trend_plan
    assert "org_name" not in trend_plan and "over4h" not in trend_plan


def test_current_versions_uses_partition_pruning(spark, warehouse):
    dimensions.rebuild(warehouse, build_monthly_rows(spark, HALF_YEAR))
    assert re.search(
        r"PartitionFilters: \[.*is_current",
        get_physical_plan(current_versions(warehouse.read(DIM_PROVIDER))),
    )


@pytest.mark.parametrize(
    "name", ["staging_gate_report", "totals_reconciliation", "department_type_summary"]
)
def test_codegen_for_wide_rows_stays_within_jit_method_size_limit(
    spark, data_dirs, name
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_physical_plan(
            all_queries()[name](spark, data_dirs["small"]), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8000
