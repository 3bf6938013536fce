"""Tests for the late-month backfill's scans and per-fact report. The invalid files are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, udf

from tests.builders import (
    HALF_YEAR,
    file_name,
    select_half_year_months,
    month,
    build_monthly_rows,
    table,
)
from tests.compare import assert_rows_equal, get_physical_plan
from wardledger import schema
from wardledger.plans import facts
from wardledger.plans.warehouse import DIM_DATE
from wardledger.queries.loads import late_month_backfill

ASH = ("A1", None, "Ash")
ALDER = ("a1 ", None, "Alder")
ELM = ("", "N", "Elm")
PROVIDERS_BY_MONTH = {
    1: [ASH, ELM],
    2: [ALDER],
    3: [ALDER, ELM],
    4: [ELM, ELM],
    5: [(None, "N", "Fir")],
    6: [],
    7: [ALDER],
}


@pytest.fixture
def backfilled(spark, tmp_path):
    def run_backfill(*delivery_order):
        listing = (
            {
                "folder": "monthly",
                "file_name": file_name(month_number),
                "delivered_at": datetime(2025, 9, day),
            }
            for day, month_number in enumerate(delivery_order, 1)
        )
        table(spark, schema.FOLDER_LISTING, listing).write.parquet(
            f"{tmp_path}/folder_files.parquet"
        )
        build_monthly_rows(spark, PROVIDERS_BY_MONTH).write.parquet(
            f"{tmp_path}/monthly_returns.parquet"
        )
        return late_month_backfill(spark, str(tmp_path))

    return run_backfill


def test_backfill_reports_every_fact_and_compares_only_rewritten_months(backfilled):
    report_df = backfilled(1, 3, 7, 2, 4, 5, 6)
    is_key_unchanged = col("provider_key") == col("old_provider_key")
    assert_rows_equal(
        report_df.select(
            "month_start",
            "org_code",
            "action",
            "version_from",
            "version_to",
            "old_version_from",
            is_key_unchanged,
        ),
        [
            (month(1), "A1", "kept", month(1), month(2), month(1), True),
            (month(1), "", "kept", month(1), month(7), month(1), True),
            (month(2), "a1 ", "inserted", month(2), schema.OPEN_END_DATE, None, None),
            (
                month(3),
                "a1 ",
                "rekeyed",
                month(2),
                schema.OPEN_END_DATE,
                month(3),
                False,
            ),
            (month(3), "", "kept", month(1), month(7), month(1), True),
            (
                month(7),
                "a1 ",
                "rekeyed",
                month(2),
                schema.OPEN_END_DATE,
                month(3),
                False,
            ),
        ],
    )
    main_plan = get_physical_plan(report_df).partition("Subqueries")[0]
    partition_filter_ops = re.findall(
        r"PartitionFilters: .*month_start#\d+ (\S+) 2025-02-01", main_plan
    )
    assert partition_filter_ops == [">="]


def test_backfill_leaves_facts_unchanged_when_no_late_file_is_valid(backfilled):
    report_df = backfilled(1, 2, 3, 7, 4, 5, 6)
    outcomes_df = report_df.selectExpr(
        "action", "provider_key = old_provider_key", "version_from = old_version_from"
    )
    assert_rows_equal(outcomes_df, [("kept", True, True)] * 6)


def test_backfill_scans_source_only_for_validation_history_and_late_facts(
    spark, warehouse
):
    facts.backfill_facts(
        warehouse, build_monthly_rows(spark, select_half_year_months(2, 4, 5, 6))
    )
    returns_df = build_monthly_rows(spark, HALF_YEAR)
    rows_read = spark.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    facts.backfill_late_months(
        warehouse, returns_df.filter(udf(count_row, "boolean").asNondeterministic()())
    )
    assert rows_read.value == 3 * returns_df.count()
    assert_rows_equal(warehouse.read(DIM_DATE).select("month_number"), zip(range(1, 7)))
