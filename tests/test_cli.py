"""Test the CLI end to end, from CSV ingestion to reports."""

import csv

import pytest

from tests.builders import (
    HALF_YEAR,
    HALF_YEAR_HISTORY,
    SPAN_COLUMNS,
    select_half_year_months,
    build_monthly_rows,
    write_monthly_files,
)
from tests.compare import assert_rows_equal
from wardledger.cli import DONE, REFUSED, UNUSABLE, main
from wardledger.plans.warehouse import DIM_DATE, DIM_PROVIDER, FACTS
from wardledger.streaming.monitoring import ABSENCE_ALERTS

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_load_inspect_logs_and_restore(warehouse, inbox, capsys):
    write_monthly_files(inbox, HALF_YEAR)
    (inbox / "2025-07.csv").write_text("Period\n")
    assert run("load", warehouse.path, inbox) == REFUSED
    assert_rows_equal(
        warehouse.read(DIM_PROVIDER).select(*SPAN_COLUMNS), HALF_YEAR_HISTORY
    )
    assert run("load-log", warehouse.path) == DONE
    assert "totals_rows" in capsys.readouterr().out
    for command, expected_output in (
        ("evidence", "occurrences"),
        ("deliveries", "invalid"),
    ):
        assert run(command, warehouse.path) == DONE
        assert expected_output in capsys.readouterr().out

    assert run("restore", warehouse.path, 2) == DONE
    assert warehouse.read(DIM_DATE).count() == 2


def test_scanned_files_feed_queries_and_streams(store, inbox, tmp_path):
    data_dir = tmp_path / "data"
    report_dir = tmp_path / "report"
    assert (
        run(
            "scan",
            write_monthly_files(inbox, select_half_year_months(1, 2, 3)),
            "--output",
            data_dir / "monthly_returns.parquet",
        )
        == DONE
    )

    assert (
        run("query", "audit_recoded", data_dir, "--output", report_dir, "--csv") == DONE
    )
    exported_rows = [
        row
        for part_file in report_dir.glob("*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert [
        (row["previous_org_code"], row["current_org_code"]) for row in exported_rows
    ] == [("E01", "E02")]

    assert run("watch", "absences", store.path, data_dir) == DONE
    assert_rows_equal(store.read(ABSENCE_ALERTS.name).select("code_key"), [("d01",)])


@pytest.fixture
def rows(spark, tmp_path):
    """Write three months of rows to a Parquet table in a landing directory and return the table path."""
    path = tmp_path / "landing" / "first"
    build_monthly_rows(spark, select_half_year_months(1, 2, 3)).coalesce(
        1
    ).write.parquet(str(path))
    return path


@pytest.mark.parametrize(
    ("command", "table", "row_count"),
    [
        ("catch-up", DIM_PROVIDER, 13),
        ("watch-merge", DIM_PROVIDER, 13),
        ("quarantine", "clean_rows", 26),
        ("dashboard", "performance_dashboard", 15),
    ],
)
def test_jobs_populate_tables_from_parquet_input(
    store, rows, command, table, row_count
):
    assert run(command, store.path, rows) == DONE
    assert store.read(table).count() == row_count


@pytest.mark.parametrize(
    ("command", "table", "shown"),
    [("audit", "Removed", "Cedar"), ("watch-stage", "staged_history", "Ash")],
)
def test_jobs_populate_tables_from_csv_folder(
    store, inbox, capsys, command, table, shown
):
    assert (
        run(
            command,
            store.path,
            write_monthly_files(inbox, select_half_year_months(1, 2)),
        )
        == DONE
    )
    assert run("show", store.path, table) == DONE
    assert shown in capsys.readouterr().out


def test_rebuild_and_maintenance_commands(warehouse, rows):
    assert run("rebuild", warehouse.path, rows, "--facts") == DONE
    assert run("repair", warehouse.path) == DONE
    assert run("compact", warehouse.path) == DONE
    assert run("backfill", warehouse.path, rows) == DONE
    assert run("--exact", "roll-back", warehouse.path) == UNUSABLE
    assert run("roll-back", warehouse.path) == DONE
    assert [
        warehouse.read(table).count() for table in (DIM_DATE, DIM_PROVIDER, FACTS)
    ] == [2, 10, 18]


def test_revise_upserts_stored_figures(store, rows, data_dirs):
    assert run("store-figures", store.path, rows) == DONE
    assert (
        run("revise", store.path, f"{data_dirs['odd']}/revised_returns.parquet") == DONE
    )
    assert_rows_equal(
        store.read("monthly_figures").select("origin").distinct(),
        [("original",), ("inserted",)],
    )


def test_jobs_with_missing_input_fail_and_log_the_reason(store, inbox, caplog):
    assert run("audit", store.path, inbox) == UNUSABLE
    assert run("show", store.path, "Summary") == UNUSABLE
    assert run("rebuild", store.path, inbox / "absent") == UNUSABLE
    assert "holds no .csv file" in caplog.text and "has no table Summary" in caplog.text
