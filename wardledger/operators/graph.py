"""Chain resolution and connected components in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from wardledger.session import checkpointed, materialize_to_parquet

# Each iteration doubles the path length, so a chain still unresolved after this many must contain a cycle.
_MAX_DOUBLINGS = 40


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve each chain of ``node`` to ``target`` links to its terminal node, using pointer jumping.

    Each ``node`` must have exactly one link, and the links must be acyclic. Every row gets ``end``, the first
    target with no outgoing link, and ``hop_count``.
    """
    paths = materialize_to_parquet(
        links.selectExpr("*", "target AS end", "1L AS hop_count", "true AS may_go_on")
    )
    for _ in range(_MAX_DOUBLINGS):
        unresolved = paths.filter("may_go_on")
        if unresolved.isEmpty():
            return paths.drop("may_go_on")
        next_paths = paths.selectExpr(
            "node AS end", "struct(end, hop_count, may_go_on) AS onward"
        )
        extended = unresolved.join(next_paths, "end", "left").selectExpr(
            *links.columns,
            "coalesce(onward.end, end) AS end",
            "hop_count + coalesce(onward.hop_count, 0) AS hop_count",
            "onward.may_go_on IS TRUE AS may_go_on",
        )
        paths = materialize_to_parquet(
            extended.unionByName(paths.filter("NOT may_go_on"))
        )
    raise ValueError("The links hold a cycle.")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the edges ``(a, b)`` with ``component``, a representative of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to the node
    with the lowest hash among itself and its neighbours, which shrinks any graph by a constant factor,
    including long chains. No task has to hold an entire component.
    """
    edges = materialize_to_parquet(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(checkpointed(_find_min_neighbours(edges, seed=len(mappings))))
        edges = materialize_to_parquet(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("id"))
        for name in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("lowest")
    )
    return candidates.groupBy("node").agg(expr("min(lowest).id AS component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
