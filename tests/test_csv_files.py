"""Test reading folders of CSV files. All files, valid and malformed, are synthetic."""

import gzip

import pytest

from tests.builders import settings
from tests.compare import assert_rows_equal, collect_rows
from wardledger.functions.fields import NULL_TOKENS
from wardledger.plans.scanning import scan_monthly_files, scan_audit_series
from wardledger.sources.csv_folder import CsvFolder


def collect_scanned_rows(spark, folder, *columns):
    return collect_rows(scan_monthly_files(spark, str(folder)), *columns)


def test_columns_are_resolved_by_name_per_file(spark, inbox):
    (inbox / "a.csv").write_text("Org Code,Org name\n007,Ash\n")
    (inbox / "b.csv").write_text(
        'Notes,Org name,Org Code,Org Code\nx,"Elm, ""East""", B1 ,second\n'
    )
    assert_rows_equal(
        collect_scanned_rows(
            spark, inbox, "file_name", "org_code", "org_name", "period"
        ),
        [("a.csv", "007", "Ash", None), ("b.csv", " B1 ", 'Elm, "East"', None)],
    )


def test_ignores_bom_crlf_and_empty_lines(spark, inbox):
    (inbox / "a.csv").write_bytes(
        "\ufeffOrg Code,Org name\r\n\r\nA1,Ash\r\n\nB1,Élm".encode()
    )
    assert_rows_equal(
        collect_scanned_rows(spark, inbox, "row_no", "org_code", "org_name"),
        [(1, "A1", "Ash"), (2, "B1", "Élm")],
    )


def test_short_rows_are_padded_and_extra_fields_are_flagged(spark, inbox):
    (inbox / "a.csv").write_text(
        "Org Code,Org name\nA1\nB1,Elm,\n,\nOrg Code,Org name\n"
    )
    assert_rows_equal(
        collect_scanned_rows(spark, inbox, "org_code", "org_name", "has_surplus"),
        [
            ("A1", None, False),
            ("B1", "Elm", True),
            (None, None, False),
            ("Org Code", "Org name", False),
        ],
    )


def test_quoted_and_unquoted_null_tokens_parse_as_null(spark, inbox):
    rows = [f'{token},"{token}"' for token in NULL_TOKENS]
    (inbox / "a.csv").write_text("\n".join(["Org Code,Org name", *rows, "none, NA"]))
    assert_rows_equal(
        collect_scanned_rows(spark, inbox, "org_code", "org_name"),
        [(None, None)] * len(rows) + [("none", " NA")],
    )


def test_row_order_is_preserved_across_input_splits(spark, inbox):
    for name in ("a.csv", "b.csv"):
        (inbox / name).write_text("\n".join(["Org Code", *map(str, range(1, 3001))]))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = collect_scanned_rows(spark, inbox, "row_no", "org_code")
    assert_rows_equal(rows, [(row_no, str(row_no)) for row_no in range(1, 3001)] * 2)


def test_reads_plain_and_compressed_part_files(spark, inbox):
    (inbox / "a.csv").mkdir()
    (inbox / "a.csv" / "part-00000").write_text("Org Code\nA1\n")
    (inbox / "a.csv" / "part-00002.gz").write_bytes(gzip.compress(b"B1\n"))
    (inbox / "a.csv" / "part-00010").write_text("C1\n")
    (inbox / "b.csv").write_text("Org Code\nD1\n")
    assert_rows_equal(
        collect_scanned_rows(spark, inbox, "file_name", "row_no", "org_code"),
        [
            ("a.csv", 1, "A1"),
            ("a.csv", 2, "B1"),
            ("a.csv", 3, "C1"),
            ("b.csv", 1, "D1"),
        ],
    )


def test_file_names_are_preserved(spark, inbox):
    names = [
        "2025-09 (1).csv",
        "a+b 100%.csv",
        "[x]{y}*.csv",
        "_2.csv",
        ".3.csv",
        "copy 10:30.csv",
    ]
    for name in [*names, "upper.CSV", "2025-12.csv.tmp"]:
        (inbox / name).write_text("Org Code\nA1\n")
    assert_rows_equal(
        scan_audit_series(spark, str(inbox)).select("file_no", "file_name"),
        enumerate(sorted(names), 1),
    )
    assert_rows_equal(collect_scanned_rows(spark, inbox, "file_name"), zip(names))


def test_raises_when_folder_has_no_csv_or_requested_file_is_missing(spark, inbox):
    (inbox / "notes.txt").write_text("Org Code\n")
    with pytest.raises(FileNotFoundError, match="no .csv file"):
        CsvFolder(spark, str(inbox))
    with pytest.raises(FileNotFoundError, match="lacks a.csv"):
        CsvFolder(spark, str(inbox), ["a.csv"])


def test_audit_series_handles_header_drift_and_skips_files_without_code_column(
    spark, inbox, caplog
):
    (inbox / "1.csv").write_text(
        "Org.Code,ORG_CODE,Org.Name,Parent Org Name\nloose,A1, Ash ,N\nloose,A1,Later,S\n"
    )
    (inbox / "2.csv").write_text("Code,Org name\nA1,Ash\n")
    (inbox / "3.csv").write_text("org code\n")
    (inbox / "4.csv").write_text("org name,(org) code\nNA,A1\n")
    assert_rows_equal(
        scan_audit_series(spark, str(inbox)),
        [
            ("1.csv", 1, "A1", " Ash ", "N", "ash", "n"),
            ("4.csv", 3, "A1", None, "", "", ""),
        ],
    )
    assert "2.csv has no code column" in caplog.text


def test_reads_header_without_scanning_entire_file(spark, inbox):
    (inbox / "a.csv").mkdir()
    (inbox / "a.csv" / "part-00000").write_text("\n\r\nOrg Code,Org name\nA1\n")
    (inbox / "a.csv" / "part-00001.gz").write_text(
        "not compressed, so that reading it would fail"
    )
    assert_rows_equal(
        CsvFolder(spark, str(inbox)).headers.select("header"),
        [(["Org Code", "Org name"],)],
    )


def test_long_header_after_many_empty_lines_is_not_truncated(spark, inbox):
    (inbox / "a.csv").write_text(
        "\r\n" * 3_000 + "é" * 50_000 + ",Org Code\nx,A1\n", encoding="utf-8"
    )
    assert_rows_equal(
        collect_scanned_rows(spark, inbox, "file_name", "org_code"), [("a.csv", "A1")]
    )
