"""Tests for staging validation and the staging job. The invalid files are synthetic."""

import pytest

from tests.builders import HALF_YEAR, select_half_year_months, write_monthly_files
from tests.compare import assert_rows_equal
from wardledger.plans.refusals import read_rejection_evidence
from wardledger.plans.staging import Delivery, stage_file, stage_folder
from wardledger.plans.warehouse import STAGING
from wardledger.schema import PROVIDER_COLUMNS

# (file content, expected verdict) pairs. {} is a placeholder for a period matching the file's month.
FILE_CASES = [
    ("Period,Org Code\n{},A1\nTOTAL,", "ok"),
    ("Org Code,Period\nA1,{}\n,\ttotal \nA1,{}", "ok"),
    ("Period,Org Code\n{}," + "é" * 50 + "\nTOTAL," + "9" * 51, "ok"),
    ("Period,Org Code\n{},A1,\nTOTAL,", "surplus_fields"),
    ("period,Org Code\n{},A1\nTOTAL,", "no_period_column"),
    ("", "no_period_column"),
    ("Period,Org Code", "totals_rows"),
    ("Period,Org Code\n{},A1", "totals_rows"),
    ("Period,Org Code\n{},A1\nTOTAL,\nTotal,", "totals_rows"),
    ("Period,Org Code\nTOTAL,", "period_values"),
    ("Period,Org Code\n{},A1\n,\nTOTAL,", "period_values"),
    ("Period,Org Code\n{},A1\nx{},B1\nTOTAL,", "period_values"),
    ("Period,Org Code\nEDRet-JAN-2025,A1\nTOTAL,", "period_unparsed"),
    ("Period,Org Code\n,A1\nTOTAL,", "period_unparsed"),
    ("Period,Notes\nEDRet-MAY-1999,A1\nTOTAL,", "month_mismatch"),
    ("Period,Notes\n{},A1\nTOTAL,", "unknown_column"),
    ("Period,Org Code,Org Code\n{},A1,A1\nTOTAL,", "unknown_column"),
    ("Period,Org Code\n{}," + "x" * 51 + "\nTOTAL,", "too_long"),
]


def test_file_verdict_is_first_failed_check(spark, inbox):
    for year, (content, _) in enumerate(FILE_CASES, 2000):
        (inbox / f"{year}-05.csv").write_text(
            content.replace("{}", f"EDRet-May-{year}"), encoding="utf-8"
        )
    assert [batch.verdict for batch in Delivery(spark, str(inbox)).batches] == [
        verdict for _, verdict in FILE_CASES
    ]


def test_stage_file_overwrites_staging_and_drops_totals_row(warehouse, inbox):
    folder = write_monthly_files(inbox, select_half_year_months(1, 2, 3))
    stage_file(warehouse, folder, "2025-01.csv")
    result = stage_file(warehouse, folder, "2025-02.csv")

    assert (result.staged_file, result.rows_in_staging, result.refused) == (
        "2025-02.csv",
        8,
        {},
    )
    staged_df = warehouse.read(STAGING).select(
        *PROVIDER_COLUMNS, "period", "report_month"
    )
    assert_rows_equal(
        staged_df,
        [(*provider, "EDRET-FEBRUARY-2025", "2025-02") for provider in HALF_YEAR[2]],
    )


def test_rejected_file_is_logged_and_leaves_staging_unchanged(warehouse, inbox):
    folder = write_monthly_files(inbox, select_half_year_months(1))
    (inbox / "2025-02.csv").write_bytes((inbox / "2025-01.csv").read_bytes())
    stage_file(warehouse, folder, "2025-01.csv")
    result = stage_file(warehouse, folder, "2025-02.csv")

    assert (result.staged_file, result.rows_in_staging) == (None, 10)
    assert result.refused == {"2025-02.csv": "month_mismatch"}
    assert_rows_equal(
        warehouse.load_log().select("source", "verdict"), result.refused.items()
    )


def test_stage_folder_raises_error_without_csv_files(warehouse, inbox):
    with pytest.raises(FileNotFoundError):
        stage_folder(warehouse, str(inbox))
    assert warehouse.snapshot().version == 0


def test_staging_rereads_only_selected_file(spark, inbox):
    delivery = Delivery(
        spark, write_monthly_files(inbox, select_half_year_months(1, 2, 3))
    )
    assert delivery.staged_rows(delivery.passed[1:2]).inputFiles() == [
        (inbox / "2025-02.csv").as_uri()
    ]


def test_misnamed_and_unreadable_files_are_rejected_with_evidence_without_blocking_others(
    warehouse, inbox
):
    folder = write_monthly_files(inbox, select_half_year_months(1))
    (inbox / "_2.csv").write_bytes((inbox / "2025-01.csv").read_bytes())
    (inbox / "copy 10:30.csv").write_text("Period\nx\nx\nPeriod\nTOTAL\n")
    (inbox / "2025-02.csv" / "stray").mkdir(parents=True)
    assert stage_folder(warehouse, folder).staged_file == "2025-01.csv"
    assert_rows_equal(
        read_rejection_evidence(warehouse),
        [
            ("_2.csv", "_2", "month_mismatch", "2025-01", 10),
            ("copy 10:30.csv", "copy 10:30", "period_values", "x", 2),
            ("copy 10:30.csv", "copy 10:30", "period_values", "Period", 1),
            ("2025-02.csv", "2025-02", "unreadable", None, 0),
        ],
    )
