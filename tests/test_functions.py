"""Tests for the column expressions. The malformed values are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct, to_date

from tests.builders import to_csv_text
from wardledger.functions import fields, measures, months, text
from wardledger.session import create_local_dataframe

MAY = date(2025, 5, 1)


def evaluate(spark, expression, values):
    """Evaluate an expression over column ``x`` and return a mapping of each input value to its result."""
    return dict(
        create_local_dataframe(spark, zip(values), "x STRING")
        .select("x", expression)
        .collect()
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.folded,
            {
                "Ab  ": "ab",
                " Ab": " ab",
                "Ab\t": "ab\t",
                "ÉŴ": "éŵ",
                "": "",
                None: None,
            },
        ),
        (
            text.normalized,
            {"\t Ab\u00a0\u3000": "ab", "A  b": "a  b", "\u200bA": "\u200ba", None: ""},
        ),
        (
            months.file_stem,
            {"2025-05.csv": "2025-05", "a.csv.tmp": "a.csv", "plain": "plain"},
        ),
        (
            months.label_month,
            {"2025-05": MAY, "1900-01": date(1900, 1, 1), "2999-12": date(2999, 12, 1)},
        ),
        (
            months.label_month,
            dict.fromkeys(
                ["2025-5", "2025-13", "1899-12", "2025-05 ", "2025-05\n", "2025", None]
            ),
        ),
        (
            months.file_month,
            {
                "2025-05.csv": MAY,
                "2025-05.CSV": None,
                "2025-05 (1).csv": None,
                "2025-05": None,
            },
        ),
        (
            months.period_month,
            dict.fromkeys(
                ["EDRet-MAY-2025", "x-may-2025", "-May-2025", " a b-mAY-2025"], MAY
            ),
        ),
        (
            months.period_month,
            dict.fromkeys(
                ["X-JAN-2025", "MAY-2025", "X-MAY-25", "X-MAY-2025 ", "A-B-MAY-2025"]
            ),
        ),
        (
            months.is_totals_period,
            {
                "TOTAL": True,
                "\ttotal\u00a0": True,
                "Totals": False,
                "-": False,
                None: False,
            },
        ),
        (
            measures.count_value,
            {"0": 0, "007": 7, "999999999": 999_999_999, "000000000": 0},
        ),
        (
            measures.count_value,
            dict.fromkeys(
                ["", " 5", "5 ", "+5", "-5", "1,2", "1.0", "1e3", "\u0663", None]
            ),
        ),
        (
            measures.count_value,
            dict.fromkeys(["1000000000", "0000000000", "5\n", "5L"]),
        ),
    ],
)
def test_known_values(spark, function, expected):
    assert evaluate(spark, function("x"), expected) == expected


def test_count_value_accepts_custom_digit_limit(spark):
    expected = {"9" * 18: 10**18 - 1, "9" * 19: None}
    assert evaluate(spark, measures.count_value("x", digits=18), expected) == expected


def test_month_gap_counts_boundaries_and_ignores_days(spark):
    gap = months.month_gap(lit(date(2025, 1, 31)), to_date("x"))
    expected = {"2025-03-01": 2, "2025-01-01": 0, "2024-12-31": -1, "2026-01-30": 12}
    assert evaluate(spark, gap, expected) == expected


def test_month_attributes(spark):
    attributes = struct(*months.month_attributes(to_date("x")))
    assert evaluate(spark, attributes, ["2025-04-01"]) == {
        "2025-04-01": (24304, 2025, 4, "April")
    }


def test_length_limits_count_characters(spark):
    expected = {"𝒳𝒳𝒳": False, "abc ": True, None: False}
    assert evaluate(spark, text.too_long({"x": 3}), expected) == expected


def test_split_fields_handles_malformed_records(spark):
    expected = {
        'a,"never closed, at all': ["a", "never closed, at all"],
        'in"side, "padded"': ['in"side', ' "padded"'],
        '"",': ["", ""],
        '"': [""],
    }
    assert evaluate(spark, fields.split_fields("x"), expected) == expected


def test_split_fields_does_not_truncate_long_quoted_field(spark):
    values = ['a",' * 50_000, "end"]
    line = to_csv_text([values]).removesuffix("\n")
    assert evaluate(spark, fields.split_fields("x"), [line]) == {line: values}


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é\t'), min_size=1, max_size=5), min_size=20, max_size=40
    )
)
def test_split_fields_round_trips_csv_records(spark, records):
    expected = {to_csv_text([record]).removesuffix("\n"): record for record in records}
    assert evaluate(spark, fields.split_fields("x"), expected) == expected
