"""Tests for the single-pass SCD2 merge, checked against hand-calculated results and sequential monthly loads."""

from datetime import datetime, timedelta, timezone
from itertools import product

import pytest

from tests.builders import (
    HALF_YEAR,
    HALF_YEAR_HISTORY,
    SPAN_COLUMNS,
    LOAD_TIMESTAMP,
    build_batch_rows,
    build_provider_dimension,
    month,
    span,
)
from tests.compare import assert_rows_equal, collect_rows
from wardledger.functions.text import exact
from wardledger.operators.gates import validate_batches, collect_batches
from wardledger.operators.scd2 import (
    DEFAULT_RULES,
    MAX_SEPARATE_LOADS,
    MergeRules,
    ProviderMerge,
)


def build_provider_merge(spark, loads, dimension_df=None, rules=DEFAULT_RULES):
    df = build_batch_rows(spark, loads)
    batches = collect_batches(
        validate_batches(df, "batch_id", rules.compare), "batch_id"
    )
    return ProviderMerge(df, "batch_id", batches, dimension_df, rules)


def build_expected_spans(code, months, expiry_gap):
    """Return the expected spans for a code whose characters give its name in each load ("-" means absent)."""
    versions = []
    for month_no, name in zip(months, code, strict=False):
        current = next(
            (version for version in versions if version["closed"] is None), None
        )
        if name == "-":
            if current and month_no - current["last_seen"] >= expiry_gap:
                current["closed"] = month_no
        elif current and current["name"] == name:
            current["last_seen"] = month_no
        else:
            if current:
                current["closed"] = month_no
            reason = (
                "Attribute change"
                if current
                else "Reappeared" if versions else "New provider"
            )
            versions.append(
                {
                    "name": name,
                    "opened": month_no,
                    "closed": None,
                    "reason": reason,
                    "last_seen": month_no,
                }
            )
    return [span(code, None, **version) for version in versions]


def test_half_year_merge_produces_expected_history_and_transition_counts(spark):
    merge = build_provider_merge(spark, HALF_YEAR.items())
    assert_rows_equal(merge.dimension().select(*SPAN_COLUMNS), HALF_YEAR_HISTORY)
    assert merge.move_counts() == [
        (0, 0, 0, 10, 0, 0, 0),
        (0, 0, 0, 0, 0, 0, 8),
        (2, 2, 2, 1, 0, 1, 5),
        (1, 1, 1, 1, 1, 1, 6),
        (1, 1, 1, 1, 0, 2, 8),
        (0, 0, 0, 0, 0, 0, 9),
    ]


@pytest.mark.parametrize(
    ("months", "expiry_gap", "stored_loads"),
    [
        ([1, 2, 3, 4, 5, 6], 2, 0),
        ([1, 2, 3, 4, 5, 6], 2, 3),
        ([1, 4, 5, 8, 9, 14], 2, 2),
        ([1, 1, 2, 3, 3, 3], 2, 0),
        ([1, 2, 2, 4, 4, 5], 2, 4),
        ([1, 2, 2, 3, 5, 6], 1, 2),
        ([1, 2, 3, 4, 6, 7], 3, 1),
    ],
)
def test_merge_matches_sequential_loads_for_all_histories(
    spark, months, expiry_gap, stored_loads
):
    codes = ["".join(names) for names in product("ab-", repeat=len(months))]

    def get_expected_versions(load_count):
        return {
            version
            for code in codes
            for version in enumerate(
                build_expected_spans(code, months[:load_count], expiry_gap)
            )
        }

    loads = [
        (
            month_no,
            [
                (code, None, code[load_index])
                for code in codes
                if code[load_index] != "-"
            ],
        )
        for load_index, month_no in enumerate(months)
    ]
    existing_df = build_provider_dimension(
        spark, [values for _, values in get_expected_versions(stored_loads)]
    )
    merge = build_provider_merge(
        spark, loads[stored_loads:], existing_df, MergeRules(expiry_gap=expiry_gap)
    )
    assert_rows_equal(
        merge.dimension().select(*SPAN_COLUMNS),
        [values for _, values in get_expected_versions(len(months))],
    )

    expected_by_load = []
    for load_index in range(stored_loads, len(months)):
        already_closed = {
            version
            for version in get_expected_versions(load_index)
            if not version[1][SPAN_COLUMNS.index("is_current")]
        }
        expected_by_load += [
            (load_index - stored_loads + 1, *values)
            for _, values in get_expected_versions(load_index + 1) - already_closed
        ]
    assert_rows_equal(
        merge.live_versions_by_load().select("after_load", *SPAN_COLUMNS),
        expected_by_load,
    )


def test_surrogate_keys_are_contiguous_ordered_by_month_and_independent_of_row_order(
    spark,
):
    def collect_keys(loads):
        versions_df = build_provider_merge(spark, loads).live_versions(highest_key=40)
        return sorted(
            collect_rows(versions_df, "provider_key", "valid_from", "org_code")
        )

    key_rows = collect_keys(HALF_YEAR.items())
    assert [key for key, _, _ in key_rows] == list(range(41, 59))
    assert [valid_from for _, valid_from, _ in key_rows] == sorted(
        valid_from for _, valid_from, _ in key_rows
    )
    assert (
        collect_keys(
            (month_no, providers[::-1]) for month_no, providers in HALF_YEAR.items()
        )
        == key_rows
    )


def test_sets_utc_load_timestamp_on_new_versions_only(spark):
    existing_df = build_provider_dimension(
        spark, [span("A01", "N", "Ash", 1, None, "New provider", 1)]
    )
    loaded_at = datetime(2025, 3, 1, 9, tzinfo=timezone(timedelta(hours=2)))
    merged_df = build_provider_merge(
        spark, [(2, [("A01", "N", "Alder")])], existing_df
    ).dimension(loaded_at)
    assert_rows_equal(
        merged_df.select("provider_key", "load_timestamp"),
        [(1, LOAD_TIMESTAMP), (2, datetime(2025, 3, 1, 7))],
    )


RESPELLED_LOADS = [
    (
        1,
        [
            ("A1", "N", "Ash"),
            ("B1", "N", "Beech"),
            ("C1", None, "Cedar"),
            ("D1", "N", "Dale"),
        ],
    ),
    (
        2,
        [
            ("a1 ", "N", "Ash"),
            ("B1", "n ", "BEECH"),
            ("C1", "", "Cedar"),
            ("D1", "N", " Dale"),
        ],
    ),
]


def test_default_comparison_ignores_only_case_and_trailing_spaces(spark):
    new_versions_df = (
        build_provider_merge(spark, RESPELLED_LOADS)
        .spans()
        .filter("load_no = 2")
        .select("org_code", "reason_status")
    )
    assert_rows_equal(
        new_versions_df, [("C1", "Attribute change"), ("D1", "Attribute change")]
    )


def test_exact_comparison_detects_all_differences(spark):
    spans_df = build_provider_merge(
        spark, RESPELLED_LOADS, rules=MergeRules(compare=exact)
    ).spans()
    expected_changes = [(code, "Attribute change") for code in ("B1", "C1", "D1")]
    assert_rows_equal(
        spans_df.filter("load_no = 2").select("org_code", "reason_status"),
        [("a1 ", "New provider"), *expected_changes],
    )


def test_out_of_order_loads_raise_error(spark):
    with pytest.raises(ValueError, match="month order"):
        build_provider_merge(spark, RESPELLED_LOADS[::-1])


def test_single_month_merge_matches_closed_versions_on_normalized_code(spark):
    closed_versions = [
        span(code, None, "Ash", 1, 3, "New provider", 1) for code in ("A ", "b", "c")
    ]
    existing_df = build_provider_dimension(
        spark, [*closed_versions, span("c", None, "Ash", 4, None, "Reappeared", 4)]
    )
    merge = build_provider_merge(
        spark, [(5, [(code, None, "Ash") for code in "acd"])], existing_df
    )
    new_versions_df = (
        merge.spans().filter("load_no > 0").select("org_code", "reason_status")
    )
    assert_rows_equal(new_versions_df, [("a", "Reappeared"), ("d", "New provider")])


def test_tracks_last_seen_month_per_load_up_to_max_separate_loads(spark):
    max_loads = MAX_SEPARATE_LOADS
    loads = [
        (month_no, [("odd" if month_no % 2 else "even", None, "Ash")])
        for month_no in range(1, max_loads + 2)
    ]
    states_df = (
        build_provider_merge(spark, loads[:max_loads])
        .live_versions_by_load()
        .filter("org_code = 'even'")
    )
    expected = [
        (load_no, month(load_no - load_no % 2)) for load_no in range(2, max_loads + 1)
    ]
    assert_rows_equal(states_df.select("after_load", "last_seen_month"), expected)

    over_limit_merge = build_provider_merge(spark, loads)
    assert_rows_equal(
        over_limit_merge.dimension().select("last_seen_month"),
        [(month(max_loads),), (month(max_loads + 1),)],
    )
    with pytest.raises(ValueError, match="at most"):
        over_limit_merge.live_versions_by_load()
