"""Tests for the knapsack solver against brute force, and for source mixing against hand-computed targets."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import create_documents_df
from wardledger.llm.knapsack import select_within_budget, nearest_subset_sum
from wardledger.llm.mixing import MixConfig, mix_documents, plan_mix
from wardledger.llm.queries import STANDARD_MIX, source_mix_plan

SOURCED_DOCUMENT_SCHEMA = "doc_id LONG, text STRING, source STRING"


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(0, 6), max_size=4),
    st.integers(0, 400),
)
def test_nearest_subset_sum_matches_brute_force(counts_by_length, budget):
    lengths, counts = (
        np.array(list(values), int)
        for values in (counts_by_length, counts_by_length.values())
    )
    selected_counts = nearest_subset_sum(
        lengths, counts, budget, np.random.default_rng(0)
    )
    totals = {
        int(np.dot(choice, lengths))
        for choice in product(*(range(count + 1) for count in counts))
    }
    assert np.all((selected_counts >= 0) & (selected_counts <= counts))
    assert selected_counts @ lengths == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_selection_meets_large_budget_exactly_and_preserves_long_document_share():
    lengths = np.arange(1, 20_001)
    counts = 10**11 // lengths**2 + 1
    budget = int(lengths @ counts) * 3 // 10
    selected_counts = select_within_budget(
        lengths, counts, budget, 65_536, np.random.default_rng(0)
    )
    assert selected_counts @ lengths == budget and np.all(selected_counts <= counts)
    assert (selected_counts @ lengths**2) / (counts @ lengths**2) == pytest.approx(
        0.3, abs=0.001
    )


def test_unused_budget_of_small_source_is_redistributed_by_weight(spark):
    # Sizes 10, 100 and 90 give a budget of 300. "B" sorts first and is capped at 20, then the null source at 180.
    rows = [(0, "w " * 10, "B"), (1, None, "B"), (2, "", "a")]
    rows += [(10 + i, "w\n" * 20, "a") for i in range(5)]
    rows += [(20 + i, "w " * 30, None) for i in range(3)]
    plan = plan_mix(
        create_documents_df(
            spark, [*rows, rows[0], (None, "w", "c")], SOURCED_DOCUMENT_SCHEMA
        ),
        STANDARD_MIX,
    )
    expected = [(0, 10, 10, 20.0, 20), (1, 0, 10, 20.0, 0), (2, 0, 100, 100.0, 0)]
    expected += [(10 + i, 20, 100, 100.0, 20) for i in range(5)]
    expected += [(20 + i, 30, 90, 180.0, 60) for i in range(3)]
    assert_rows_equal(
        plan.select("doc_id", "size", "source_size", "target", "taken"), expected
    )


def test_sample_mix_minimizes_deviation_from_each_source_target(spark, data_dirs):
    plan = source_mix_plan(spark, data_dirs["sample"]).toPandas()
    for (_, target), docs in plan.groupby(["source", "target"]):
        totals = {round(target) - round(target) % int(docs["size"].sum())}
        for size in docs["size"]:
            totals |= {total + size for total in totals}
        assert abs(docs["taken"].sum() - round(target)) == min(
            abs(total - round(target)) for total in totals
        )
    assert plan.groupby("source")["target"].first().sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )
    assert (plan["taken"] <= 2 * plan["size"]).all()


def test_tie_breaking_on_skewed_lengths_is_independent_of_row_order_and_partitioning(
    spark,
):
    rows = [(doc_id, "w w w", "hot") for doc_id in range(900)] + [
        (1000, "w " * 200_000, "unweighted")
    ]
    docs = create_documents_df(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    config = MixConfig({"hot": 1}, budget_share=3600 / 202_700, max_repeats=2)
    mixed_df = mix_documents(docs, config)
    assert mixed_df.columns == docs.columns
    baseline_rows = collect_rows(mixed_df)
    assert Counter(Counter(row[0] for row in baseline_rows).values()) == {
        1: 600,
        2: 300,
    }

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert_rows_equal(
        mix_documents(
            create_documents_df(other_session, rows[::-1], SOURCED_DOCUMENT_SCHEMA),
            config,
        ),
        baseline_rows,
    )


def test_selects_nothing_from_empty_input_or_null_text(spark):
    assert (
        plan_mix(
            create_documents_df(spark, [], SOURCED_DOCUMENT_SCHEMA), STANDARD_MIX
        ).count()
        == 0
    )
    assert_rows_equal(
        plan_mix(
            create_documents_df(spark, [(1, None, None)], SOURCED_DOCUMENT_SCHEMA),
            STANDARD_MIX,
        ),
        [(1, 0, 0, 0.0, 0, 0, None)],
    )
