"""Tests that compare sketch-based estimates with exact results."""

from itertools import combinations

import pytest

from tests.compare import compute_exact_metrics
from wardledger.queries import activity
from wardledger.reports import sketches

on_sample_and_edge_case_tables = pytest.mark.parametrize("tables", ["sample", "odd"])


def is_within_tolerance(estimate, expected, scale):
    return abs(estimate - expected) <= max(0.05 * scale, 2)


@on_sample_and_edge_case_tables
def test_distinct_provider_estimates_are_within_five_percent(spark, data_dirs, tables):
    exact_metrics = compute_exact_metrics("distinct_provider_counts", data_dirs[tables])
    estimates = activity.approx_distinct_providers(spark, data_dirs[tables]).collect()
    estimates_by_group = {row[:3]: row for row in estimates}
    assert len(estimates) == len(exact_metrics)
    for (grain, year, parent), row_count, code_count in exact_metrics.itertuples(
        index=False
    ):
        row = estimates_by_group[grain, year and int(year), parent]
        assert row.row_count == row_count and is_within_tolerance(
            row.provider_estimate, code_count, code_count
        )


@on_sample_and_edge_case_tables
def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dirs, tables
):
    exact_metrics = compute_exact_metrics("monthly_performances", data_dirs[tables])
    values_by_month = dict(exact_metrics.itertuples(index=False))
    estimates = sorted(
        activity.approx_performance_quantiles(spark, data_dirs[tables]).collect()
    )
    assert [row[:2] for row in estimates] == [
        (month, percentile)
        for month in sorted(values_by_month)
        for percentile in (5, 25, 50, 75, 95)
    ]
    for month, percentile, count, performance in estimates:
        ranks = [
            rank
            for rank, value in enumerate(values_by_month[month], 1)
            if value == performance
        ]
        assert count == len(values_by_month[month])
        assert any(
            abs(rank - percentile * count / 100) <= count / 100 + 1 for rank in ranks
        )
    assert estimates == sorted(
        estimates, key=lambda row: (row.month_start, row.performance)
    )


@on_sample_and_edge_case_tables
def test_file_overlap_error_is_within_five_percent_of_union_size(
    spark, data_dirs, tables
):
    exact_metrics = compute_exact_metrics("codes_per_file", data_dirs[tables])
    codes_by_file = {
        name: set(codes) for name, codes in exact_metrics.itertuples(index=False)
    }
    estimates = sorted(
        activity.approx_snapshot_overlap(spark, data_dirs[tables]).collect()
    )
    assert [row[:2] for row in estimates] == list(
        combinations(sorted(codes_by_file), 2)
    )
    for earlier, later, union_estimate, shared_estimate in estimates:
        union_size = len(codes_by_file[earlier] | codes_by_file[later])
        assert is_within_tolerance(
            union_estimate, union_size, union_size
        ) and is_within_tolerance(
            shared_estimate,
            len(codes_by_file[earlier] & codes_by_file[later]),
            union_size,
        )
        assert 0 <= shared_estimate <= union_estimate


def test_estimates_stay_within_tolerance_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id < 300000, '2025-01.csv', '2025-02.csv') AS file_name",
        "CAST(IF(id < 300000, id, id - 100000) AS STRING) AS org_code",
        "'North' AS parent_org",
        "'any' AS period",
    )
    overlap = sketches.estimate_file_overlaps(df).first()
    assert is_within_tolerance(
        overlap.union_estimate, 500_000, 500_000
    ) and is_within_tolerance(overlap.shared_estimate, 100_000, 500_000)
    for row in sketches.estimate_distinct_providers(
        sketches.build_provider_sketches(df)
    ).collect():
        assert is_within_tolerance(row.provider_estimate, 500_000, 500_000)
