"""TrustRank and Anti-TrustRank over the host link graph, using only native Spark expressions.

Trust is personalised PageRank from trusted seeds, assuming good hosts link to good hosts (Gyöngyi et al., 2004).
Distrust is the same random walk from blocked seeds on the reversed graph, which penalises hosts that link to bad hosts
(Krishnan and Raj, 2006).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from wardledger.llm.frames import ascii_lower
from wardledger.operators.groups import with_group_totals
from wardledger.session import materialize_to_parquet

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
_LINKED_HOST_PATTERN = r"""(?i)<a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Return an empty string if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host links (``source``, ``target``) from the ``url`` and ``html`` columns.

    Links in comments or scripts and links marked ``nofollow`` are not endorsements, so they are skipped.
    """
    targets = regexp_extract_all(
        regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, ""),
        lit(_LINKED_HOST_PATTERN),
        1,
    )
    return (
        pages.select(
            url_host(col("url")).alias("source"),
            explode(array_distinct(targets)).alias("target"),
        )
        .withColumn("target", ascii_lower(col("target")))
        .filter("source != '' AND source != target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for every host reachable from a seed.

    Each score column sums to 1 or is all 0. ``seeds`` has the same three columns, holding the seed weights; weights of
    duplicate hosts are summed. Links are deduplicated and nulls are ignored. Walks restart at the seeds when they reach
    a dangling node. Scores accumulate over iterations until less than ``tolerance`` of the seed mass is left to propagate.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must be from 0 up to but not 1, and the tolerance above 0."
        )
    bidirectional_expr = "stack(2, true, source, target, false, target, source) AS (trusts, source, target)"
    edges = (
        links.select("source", "target")
        .dropna()
        .distinct()
        .selectExpr(bidirectional_expr)
    )
    edges = with_group_totals(
        edges, ["trusts", "source"], "target", degree=(F.sum, lit(1))
    )
    edges = materialize_to_parquet(edges.withColumnRenamed("source", "host"))

    weights = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (trusts, mass)",
    )
    frontier = _normalize_scores(weights.filter("host IS NOT NULL AND mass > 0"))
    frontiers = []
    while True:
        observation = Observation()
        frontiers.append(
            materialize_to_parquet(
                frontier.observe(observation, F.sum("mass").alias("mass"))
            )
        )
        if (observation.get["mass"] or 0) < tolerance:
            break
        # Both sides are materialized so Spark can split skewed join partitions for high-degree hosts.
        frontier = (
            edges.join(frontiers[-1], ["trusts", "host"])
            .groupBy("trusts", col("target").alias("host"))
            .agg(F.sum(damping * col("mass") / col("degree")).alias("mass"))
        )

    # Restarting terminated walks only rescales the accumulated mass, so normalizing accounts for it.
    scores = _normalize_scores(reduce(DataFrame.unionByName, frontiers))
    return scores.groupBy("host").agg(
        expr("sum(if(trusts, mass, 0)) AS trust"),
        expr("sum(if(trusts, 0, mass)) AS distrust"),
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    """Normalize trust and distrust so that each sums to 1."""
    totals = dict(scores.groupBy("trusts").sum("mass").collect())
    total = when(col("trusts"), totals.get(True, 1.0)).otherwise(totals.get(False, 1.0))
    return scores.withColumn("mass", col("mass") / total)
