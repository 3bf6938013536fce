"""Tests for the skewed-group, graph and string similarity operators against brute-force results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    pmod,
    rank,
    row_number,
    struct,
)

from tests.builders import settings
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from wardledger.operators import graph, groups, similarity
from wardledger.session import create_local_dataframe


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with unevenly spaced IDs, where a hot key and the null key each hold a third of the rows."""
    # AQE would otherwise coalesce such a small dataset into a single partition.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(-3000, 3000).selectExpr(
            "id * id * id AS id",
            "CASE pmod(id, 3) WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE CAST(pmod(id, 101) AS STRING) END AS team",
            "nullifzero(pmod(hash(id), 50)) AS score",
        )


def test_salt_distributes_hot_key_evenly(skewed):
    bucket_counts = collect_rows(
        skewed.filter("team = 'hot'").groupBy(groups.salt_column(skewed, "id")).count(),
        "count",
    )
    assert len(bucket_counts) >= 8 and max(bucket_counts)[0] < 2 * 2000 / len(
        bucket_counts
    )


def test_group_totals_match_window_aggregates(skewed):
    team_window = Window.partitionBy("team")
    assert_rows_equal(
        groups.with_group_totals(
            skewed, ["team"], "id", size=(F.sum, lit(1)), best=(F.max, "score")
        ),
        skewed.select(
            "*", count("*").over(team_window), F.max("score").over(team_window)
        ),
    )


def test_group_position_matches_window_row_number_and_rank(skewed):
    team_window = Window.partitionBy("team")
    bucketed_df = groups.with_range_no(skewed, "team", "id")
    assert bucketed_df.filter("team = 'hot'").select("range_no").distinct().count() > 1
    numbered_df = groups.with_group_position(
        bucketed_df, ["team"], col("range_no"), "id"
    )
    assert_rows_equal(
        numbered_df.select("id", "place", "group_size"),
        skewed.select(
            "id",
            row_number().over(team_window.orderBy("id")),
            count("*").over(team_window),
        ),
    )
    ranked_df = groups.with_group_position(
        skewed, ["team"], expr("score DIV 7"), "score", rank
    )
    assert_rows_equal(
        ranked_df.select("id", "place"),
        skewed.select("id", rank().over(team_window.orderBy("score"))),
    )


@pytest.mark.parametrize(
    "score",
    [
        "NULLIF(pmod(hash(id), 3), 0)",
        "pmod(hash(id), 500) / 7",
        "IF(id % 9 > 0, 5, id)",
    ],
)
def test_rank_matches_window_rank_when_ranges_split_large_groups_and_ties(spark, score):
    df = spark.range(-6000, 6000).selectExpr(
        "id",
        "CASE pmod(id, 4) WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 101) END AS team",
        f"{score} AS score",
    )
    team_window = Window.partitionBy("team")
    assert_rows_equal(
        groups.find_large_groups(groups.sample_rows(df), ["team"]), [("hot",), (None,)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(
            groups.with_rank(df, ["team"], "score", "id"),
            df.select(
                "*",
                rank().over(team_window.orderBy(desc("score"))),
                count("*").over(team_window),
            ),
        )


def test_large_group_threshold_is_relative_to_total_row_count(spark):
    df = spark.range(1_000_000).selectExpr("IF(id % 5 = 0, -1, id % 199) AS team")
    assert_rows_equal(
        groups.find_large_groups(groups.sample_rows(df), ["team"]), [(-1,)]
    )


def test_previous_row_matches_window_lag(skewed):
    ordered_window = Window.partitionBy("team").orderBy("id")
    assert_rows_equal(
        groups.with_previous_row(skewed, ["team"], "id", "score").select(
            "id", "previous.*"
        ),
        skewed.select(
            "id", lag("id").over(ordered_window), lag("score").over(ordered_window)
        ),
    )


@pytest.mark.parametrize("kind", ["int", "string"])
def test_lowest_id_in_group_is_selected_even_with_null_value(spark, kind):
    df = create_local_dataframe(
        spark,
        [("a", 2, 5), ("a", 1, None), (None, 4, 6), (None, 3, 7)],
        "team STRING, id INT, x INT",
    )
    deduplicated_df = groups.lowest_id_in_group(
        df.withColumn("x", df.x.cast(kind)), ["team"], "id"
    )
    assert_rows_equal(
        deduplicated_df.selectExpr("team", "id", "CAST(x AS INT)"),
        [("a", 1, None), (None, 3, 7)],
    )


@pytest.mark.parametrize("max_hot_keys", [0, groups.MAX_HOT_KEYS])
def test_hot_keys_are_deduplicated_before_shuffle_by_key_without_losing_steps(
    skewed, max_hot_keys
):
    df = skewed.withColumn("step", pmod(F.hash("id"), lit(7)))
    deduplicated_df = groups.first_per_step(df, "team", "step", "id", max_hot_keys)
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)
    assert_rows_equal(
        deduplicated_df,
        df.groupBy("team", "step")
        .agg(F.min(struct(*df.columns)).alias("row"))
        .select("row.*"),
    )


def test_single_scan_finds_all_steps_and_only_hot_keys(spark):
    df = spark.range(12_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'large' WHEN 1 THEN NULL ELSE string(id) END AS team",
        "CASE id WHEN 5 THEN NULL WHEN 6 THEN 9 ELSE id % 2 END AS step",
    )
    steps_df, hot_keys_df = groups.find_steps_and_hot_keys(df, "team", "step")
    assert_rows_equal(steps_df, [(0,), (1,), (9,), (None,)])
    assert_rows_equal(hot_keys_df, [("large",), (None,)])
    assert "Range" not in get_physical_plan(steps_df) + get_physical_plan(hot_keys_df)


def test_long_link_chain_resolves_to_terminal_node(spark):
    links = [(node, node + 1) for node in range(70)] + [(100, 69), (101, 102)]
    resolved_df = graph.resolve_link_chains(
        create_local_dataframe(spark, links, "node INT, target INT")
    )
    expected = [(node, 70, 70 - node) for node in range(70)] + [
        (100, 70, 2),
        (101, 102, 1),
    ]
    assert_rows_equal(resolved_df.select("node", "end", "hop_count"), expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, leaf) for leaf in range(1000, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    expected = []
    for edge in map(set, edges):
        overlapping_components = [nodes for nodes in expected if nodes & edge]
        expected = [nodes for nodes in expected if not nodes & edge] + [
            edge.union(*overlapping_components)
        ]

    nodes_by_component = defaultdict(list)
    for node, component in graph.connected_components(
        create_local_dataframe(spark, edges, "a INT, b INT")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_edits", "comparisons_per_text"), [(1, 1), (2, 2), (2, 100)]
)
def test_similar_pairs_match_brute_force_regardless_of_block_splitting(
    spark, max_edits, comparisons_per_text
):
    rng = random.Random(max_edits)

    def generate_rows():
        words = ("".join(rng.choices("ab𝒳", k=rng.randrange(7))) for _ in range(150))
        return {
            (rng.randrange(2), word + rng.choice(["", " minor injuries unit"]))
            for word in words
        }

    left, right = generate_rows(), generate_rows()
    input_dfs = (
        create_local_dataframe(spark, rows, "parent INT, name STRING")
        for rows in (left, right)
    )
    candidate_pairs = [
        (parent, a, b, edit_distance(a, b))
        for parent, a in left
        for right_parent, b in right
        if parent == right_parent
    ]
    assert_rows_equal(
        similarity.find_similar_pairs(
            *input_dfs, ["parent"], "name", max_edits, comparisons_per_text
        ),
        [pair for pair in candidate_pairs if pair[-1] <= max_edits],
    )
