"""Test the business-key audit and its change report."""

import pytest

from tests.builders import HALF_YEAR, file_name, build_monthly_rows
from tests.compare import assert_rows_equal, collect_rows
from wardledger.operators import audit, recodes
from wardledger.operators.audit import CATEGORIES, KeyAudit
from wardledger.queries.audit import audit_dimension_disagreements
from wardledger.reports.history import build_history_from_files
from wardledger.reports.keys import find_disagreements

FEBRUARY, MARCH, APRIL, MAY, JUNE = map(file_name, range(2, 7))


def get_nonzero_counts(summary_df):
    """Return the non-zero summary counts, keyed by table name."""
    counts = dict(summary_df.collect())
    return {
        table: counts[category]
        for table, category in CATEGORIES.items()
        if counts[category]
    }


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        pytest.param(
            [[("X", None, " ")], [("Y", "", None)]],
            {"Added": 1, "Removed": 1},
            id="blank identity",
        ),
        pytest.param(
            [[("X", "N", None)], [("Y", "n", "")]], {"Recoded": 1}, id="only a parent"
        ),
        pytest.param(
            [[("X", "N", "Ash")], [("x", "N", "Ash")]],
            {"Recoded": 1},
            id="respelled code",
        ),
        pytest.param(
            [[(None, "N", "Ash")], [(None, "N", "Elm")]],
            {"Renamed_or_Reparented": 1},
            id="null code",
        ),
        pytest.param(
            [
                [("X", "N", "Ash")],
                [("Y", "N", "Ash")],
                [("X", "N", "Ash"), ("Y", "N", "Ash")],
            ],
            {"Recoded": 1, "Added": 1},
            id="a code recoded away does not reappear",
        ),
    ],
)
def test_summary_counts_for_edge_cases(spark, files, expected):
    assert (
        get_nonzero_counts(
            KeyAudit(build_monthly_rows(spark, dict(enumerate(files, 1)))).summary()
        )
        == expected
    )


def test_codes_with_same_name_and_parent_are_paired_in_file_order(spark):
    old_codes = [f"O{number}" for number in range(900, 0, -1)]
    new_codes = [f"N{number}" for number in range(1000)]
    df = build_monthly_rows(
        spark,
        {
            1: [(code, "N", "Ash") for code in old_codes],
            2: [(code, "N", "Ash") for code in new_codes],
        },
    )
    recoded_df = KeyAudit(df.withColumn("row_id", df.row_id * 1000)).recoded()
    assert_rows_equal(
        recoded_df.select("previous_org_code", "current_org_code"),
        zip(old_codes + [""] * 100, new_codes, strict=True),
    )


def test_recode_chain_can_return_to_original_code(spark):
    df = build_monthly_rows(
        spark,
        {month_no: [(code, "N", "Ash")] for month_no, code in enumerate("ABCABA", 1)},
    )
    lineage_df = recodes.resolve_final_successors(KeyAudit(df))
    assert_rows_equal(
        lineage_df.select("org_code", "hop_count"),
        zip("ABCAB", [5, 4, 3, 2, 1], strict=True),
    )
    assert set(collect_rows(lineage_df, "final_org_code", "final_month")) == {
        ("A", JUNE)
    }


def get_mismatch_reasons(spark, months):
    df = build_monthly_rows(spark, months)
    return find_disagreements(KeyAudit(df), build_history_from_files(df)).select(
        "file_name", "code_key", "reason"
    )


def test_mismatch_reasons_for_absences_and_recodes(spark):
    expected = {
        "grace_month": [
            (FEBRUARY, "c01"),
            (FEBRUARY, "d01"),
            (MARCH, "g01"),
            (JUNE, "j01"),
        ],
        "back_within_grace": [(MARCH, "c01"), (APRIL, "g01")],
        "expiry_after_grace": [
            (MARCH, "d01"),
            (APRIL, "e01"),
            (MAY, "f01"),
            (MAY, "f02"),
        ],
        "recode_not_linked": [
            (MARCH, "e01"),
            (MARCH, "e02"),
            (APRIL, "f01"),
            (APRIL, "f02"),
            (APRIL, "f03"),
        ],
    }
    assert_rows_equal(
        get_mismatch_reasons(spark, HALF_YEAR),
        [(*key, reason) for reason in expected for key in expected[reason]],
    )


def test_mismatch_reasons_for_text_differences_and_rejected_files(spark):
    before = [("A1", "N", "Ash"), ("B1", "N", "Beech")]
    after = [("a1", "N", "Ash"), ("B1", "N", " Beech")]
    renamed = [("a1", "N", "Alder"), after[1]]
    assert_rows_equal(
        get_mismatch_reasons(
            spark, {1: before, 2: after, 3: [*renamed, ("C1", "N", None)], 4: renamed}
        ),
        [
            (FEBRUARY, "a1", "code_respelled"),
            (FEBRUARY, "b1", "text_rules_differ"),
            (MARCH, "a1", "file_refused"),
            (MARCH, "c1", "file_refused"),
            (APRIL, "a1", "follows_refused_file"),
            (APRIL, "c1", "never_loaded"),
        ],
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_every_mismatch_has_a_known_reason(spark, data_dirs, tables):
    reasons = {
        row.reason
        for row in audit_dimension_disagreements(spark, data_dirs[tables]).collect()
    }
    assert reasons and "unexplained" not in reasons
