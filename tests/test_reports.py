"""Tests for reports on small synthetic returns, checked against hand-calculated results."""

from datetime import datetime

from tests.builders import file_name, month, build_monthly_rows, table
from tests.compare import assert_rows_equal
from wardledger import schema
from wardledger.operators.audit import KeyAudit
from wardledger.operators.entities import find_successor_parents
from wardledger.operators.recodes import find_delayed_recodes
from wardledger.reports import activity, history, keys, quality


def make_provider_return(code, attendances, breaches=0, parent="N"):
    return (
        code,
        parent,
        code,
        {"att_type1": str(attendances), "over4h_type1": str(breaches)},
    )


def test_large_tie_groups_share_rank_including_negative_performance(spark):
    tied_at_half = [make_provider_return(f"H{i}", 2 * i, i) for i in range(1, 1501)]
    tied_negative = [make_provider_return(f"Z{i}", 10, 30, "S") for i in range(1500)]
    others = [
        make_provider_return("A", 4, 1),
        make_provider_return("B", 4, 3),
        make_provider_return("C", 1, 2, "S"),
        make_provider_return("D", 1, 9, "S"),
    ]
    league_df = activity.build_league_table(
        build_monthly_rows(
            spark,
            {
                1: tied_at_half + tied_negative + others,
                2: [make_provider_return("B", 1)],
            },
        )
    )
    assert_rows_equal(
        league_df.groupBy(
            "parent_key", "performance", "league_rank", "peer_count", "previous_rank"
        ).count(),
        [
            ("n", 0.75, 1, 1502, None, 1),
            ("n", 0.5, 2, 1502, None, 1500),
            ("n", 0.25, 1502, 1502, None, 1),
            ("s", -1.0, 1, 1502, None, 1),
            ("s", -2.0, 2, 1502, None, 1500),
            ("s", -8.0, 1502, 1502, None, 1),
            ("n", 1.0, 1, 1, 1502, 1),
        ],
    )


def test_league_table_deduplicates_codes_and_groups_null_parents(spark):
    january = [
        make_provider_return("A", 4, 1, None),
        make_provider_return("A", 4, 0, None),
        make_provider_return("", 4, 2, None),
        make_provider_return(None, 4),
    ]
    unusable_first_returns = [
        make_provider_return("B", 0),
        make_provider_return("B", 4),
        make_provider_return("C", "1,234"),
    ]
    later_months = {
        2: [
            make_provider_return("A", 4, 3, "N "),
            make_provider_return("B", 4, "x", "n"),
        ],
        3: [],
        4: [make_provider_return("A", 4, parent="")],
    }
    assert_rows_equal(
        activity.build_league_table(
            build_monthly_rows(
                spark, {1: january + unusable_first_returns} | later_months
            )
        ),
        [
            (month(1), "A", None, 0.75, 1, 2, None),
            (month(1), "", None, 0.5, 2, 2, None),
            (month(2), "A", "n", 0.25, 2, 2, 1),
            (month(2), "B", "n", 1.0, 1, 2, None),
            (month(4), "A", "", 1.0, 1, 1, None),
        ],
    )


def test_rolling_year_spans_twelve_calendar_months_and_yoy_growth_matches_on_code(
    spark,
):
    df = build_monthly_rows(
        spark,
        {
            1: [make_provider_return("A", 100, 10), make_provider_return("B", 7)],
            12: [make_provider_return("A", 300, 30)],
            13: [make_provider_return("A", 200, 95, "S"), make_provider_return("C", 9)],
        },
    )
    assert_rows_equal(
        activity.compute_rolling_year_totals(df)
        .filter("org_code = 'A'")
        .drop("org_code"),
        [
            (month(1), 100, 1, 100, 10, 0.9),
            (month(12), 300, 2, 400, 40, 0.9),
            (month(13), 200, 2, 500, 125, 0.75),
        ],
    )
    assert_rows_equal(
        activity.compute_yoy_growth(df), [(month(13), "s", 1, 200, 100, 1.0)]
    )


def test_restatement_attributes_historical_totals_to_latest_parent(spark):
    df = build_monthly_rows(
        spark,
        {
            1: [make_provider_return("A", 100), make_provider_return("B", 7)],
            2: [make_provider_return("A", 50, parent="S")],
        },
    )
    expected = [
        (month(1), "n", 107, 7),
        (month(1), "s", 0, 100),
        (month(2), "s", 50, 50),
    ]
    assert_rows_equal(activity.restate_by_latest_parent(df), expected)


def test_detects_delayed_recode_and_ignores_reappearance_with_same_code(spark):
    elm = ("E1", "N", "Elm")
    df = build_monthly_rows(
        spark,
        {1: [("A1", "N", "Ash"), elm], 2: [], 3: [], 4: [("A2", "n", " ASH"), elm]},
    )
    assert_rows_equal(
        find_delayed_recodes(KeyAudit(df)),
        [("A2", file_name(4), "A1", file_name(2), 2)],
    )


def test_key_stability_counts_duplicates_and_nulls_separately_per_key_type(spark):
    files = {
        1: [
            ("ash", "N", "Ash"),
            ("ash", "N", "Ash"),
            (None, None, None),
            ("", "S", " ASH"),
        ],
        2: [],
        3: [(None, "", ""), (None, "n", "ash")],
        4: [("ash", "S", "Ash")],
    }
    null_file_name_df = table(
        spark, schema.FILE_ROWS, [{"org_code": "ash", "org_name": "Ash"}] * 2
    )
    assert_rows_equal(
        keys.measure_key_stability(
            build_monthly_rows(spark, files).unionByName(null_file_name_df)
        ),
        [
            (file_name(1), "code", 4, 3, 1, None, None),
            (file_name(1), "name", 4, 2, 1, None, None),
            (file_name(1), "identity", 4, 3, 1, None, None),
            (file_name(3), "code", 2, 1, 1, 2, 0),
            (file_name(3), "name", 2, 2, 0, 0, 0),
            (file_name(3), "identity", 2, 2, 0, 1, 0),
            (file_name(4), "code", 1, 1, 0, 1, 1),
            (file_name(4), "name", 1, 1, 0, 1, 0),
            (file_name(4), "identity", 1, 1, 0, 2, 1),
        ],
    )


def test_key_stability_counts_skewed_name_or_code_once(spark):
    skewed_rows = [(None, f"P{i % 2000}", "Clinic") for i in range(3000)]
    files = {
        1: skewed_rows,
        2: [(None, "P0", "Clinic")],
        3: [("clinic", "P0", "Ash")],
        4: skewed_rows,
    }
    assert_rows_equal(
        keys.measure_key_stability(build_monthly_rows(spark, files)),
        [
            *((file_name(1), key, 3000, 1, 1, None, None) for key in ("code", "name")),
            *((file_name(2), key, 1, 1, 0, 0, 0) for key in ("code", "name")),
            *(
                (file_name(3), key, 1, 1, 0, 1, 1)
                for key in ("code", "name", "identity")
            ),
            *((file_name(4), key, 3000, 1, 1, 1, 1) for key in ("code", "name")),
            (file_name(1), "identity", 3000, 2000, 1000, None, None),
            (file_name(2), "identity", 1, 1, 0, 1999, 0),
            (file_name(4), "identity", 3000, 2000, 1000, 1, 2000),
        ],
    )


def test_dissolved_parent_maps_to_successor_with_most_of_its_providers(spark):
    parents_by_month = {1: "PPP", 2: "QQR", 3: "RRR"}
    months = {
        month_no: list(zip("ABC", parents, "ABC", strict=True))
        for month_no, parents in parents_by_month.items()
    }
    expected = [("p", month(1), "q", 2, "r", 2), ("q", month(2), "r", 2, "r", 1)]
    assert_rows_equal(
        find_successor_parents(build_monthly_rows(spark, months)), expected
    )


def test_late_arriving_month_backdates_attribute_change(spark):
    df = build_monthly_rows(
        spark,
        {1: [("A1", "N", "Ash")], 2: [("A1", "N", "Alder")], 3: [("A1", "N", "Alder")]},
    )
    delivery_days = {1: 1, 3: 2, 2: 3}
    listing = (
        {"file_name": file_name(month_no), "delivered_at": datetime(2025, 4, day)}
        for month_no, day in delivery_days.items()
    )
    assert_rows_equal(
        history.diff_late_month_history(
            df, table(spark, schema.FOLDER_LISTING, listing)
        ),
        [
            ("a1", month(1), "update", month(3), month(2)),
            ("a1", month(2), "insert", None, schema.OPEN_END_DATE),
            ("a1", month(3), "delete", schema.OPEN_END_DATE, None),
        ],
    )


def test_reconciles_first_totals_row_against_valid_values(spark):
    totals_row = (None, None, None, {"period": " total", "att_type1": "25"})
    df = build_monthly_rows(
        spark,
        {
            1: [
                make_provider_return("A", 10),
                totals_row,
                make_provider_return("A", 12),
                make_provider_return("B", "1,234"),
            ]
        },
    )
    reconciled_df = quality.reconcile_totals(df).filter("measure = 'att_type1'")
    assert_rows_equal(reconciled_df, [(file_name(1), "att_type1", 22, 1, 25, 3)])
