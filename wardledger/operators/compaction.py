"""Compact the provider dimension by removing the zero-length and redundant versions left by corrected reloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nvl2, struct

from wardledger.functions.text import Comparison, text_differs, folded
from wardledger.operators.graph import resolve_link_chains
from wardledger.operators.groups import with_previous_row
from wardledger.operators.versions import group_spans_by_code, version_as_of
from wardledger.session import broadcast_if_small, materialize_to_parquet

KEPT = "kept"
ABSORBED = "absorbed"
DROPPED = "dropped"

# Columns that a surviving version inherits from the last version merged into it.
_VERSION_END_COLUMNS = ("valid_to", "is_current", "last_seen_month")


def build_compaction_map(
    dimension: DataFrame, compare: Comparison = folded
) -> DataFrame:
    """Map each ``provider_key`` to an ``action`` and its surviving version's key, interval and last-seen month, if any.

    Closed zero-length versions are dropped and mapped to the surviving version valid on that date. Contiguous versions
    with the same name and parent are merged into the first (``absorbed``). Point-in-time attributes are unchanged.
    """
    versions = dimension.withColumn("code_key", compare("org_code"))
    is_zero_length = expr("NOT is_current AND valid_from = valid_to")
    lag_cols = ("org_name", "parent_org", "valid_from", "valid_to", "is_current")
    mergeable = with_previous_row(
        versions.filter(~is_zero_length), ["code_key"], "provider_key", *lag_cols
    ).filter(
        expr("NOT previous.is_current AND previous.valid_to = valid_from")
        & expr("previous.valid_from < previous.valid_to AND valid_from < valid_to")
        & ~text_differs("org_name", "previous.org_name", compare)
        & ~text_differs("parent_org", "previous.parent_org", compare)
    )
    links = mergeable.selectExpr(
        "provider_key AS node", "previous.provider_key AS target", *_VERSION_END_COLUMNS
    )
    absorbed = resolve_link_chains(links).selectExpr(
        "node AS provider_key", "end AS surviving_key", *_VERSION_END_COLUMNS
    )

    last_absorbed = absorbed.groupBy("surviving_key").agg(
        F.max(struct("provider_key", *_VERSION_END_COLUMNS)).alias("last")
    )
    survivors = materialize_to_parquet(
        versions.filter(~is_zero_length)
        .join(absorbed, "provider_key", "left_anti")
        .join(
            last_absorbed.withColumnRenamed("surviving_key", "provider_key"),
            "provider_key",
            "left",
        )
        .withColumns(
            {name: coalesce(f"last.{name}", name) for name in _VERSION_END_COLUMNS}
        )
        .select("provider_key", "org_code", "valid_from", *_VERSION_END_COLUMNS)
    )
    # Materialize so Spark can split skewed join partitions when a code has many zero-length versions.
    spans = materialize_to_parquet(group_spans_by_code(survivors, compare=compare))
    dropped = versions.filter(is_zero_length).join(spans, "code_key", "left")
    removed = absorbed.select(
        "provider_key", lit(ABSORBED).alias("action"), "surviving_key"
    ).union(
        dropped.select(
            "provider_key", lit(DROPPED), version_as_of("valid_from")["provider_key"]
        )
    )
    survivor_lookup = survivors.drop("org_code").withColumnRenamed(
        "provider_key", "surviving_key"
    )
    kept = survivor_lookup.select(
        col("surviving_key").alias("provider_key"), lit(KEPT).alias("action"), "*"
    )
    return kept.unionByName(removed.join(survivor_lookup, "surviving_key", "left"))


def apply_compaction_map(dimension: DataFrame, key_map: DataFrame) -> DataFrame:
    """Return the compacted dimension: the kept versions, with only their ``_VERSION_END_COLUMNS`` updated."""
    kept = key_map.filter(col("action") == KEPT).select(
        "provider_key", *_VERSION_END_COLUMNS
    )
    return (
        dimension.drop(*_VERSION_END_COLUMNS)
        .join(kept, "provider_key")
        .select(dimension.columns)
    )


def with_surviving_key(facts: DataFrame, key_map: DataFrame) -> DataFrame:
    """Add ``surviving_key``, which is null if the fact's version was dropped with no surviving version."""
    removed = key_map.filter(col("action") != KEPT).select(
        "provider_key", "action", "surviving_key"
    )
    joined = facts.join(broadcast_if_small(removed), "provider_key", "left")
    return joined.withColumn(
        "surviving_key", nvl2("action", "surviving_key", "provider_key")
    ).drop("action")
