"""Detect delayed, fuzzy-matched and chained recodes, which an exact match on one file pair misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, last

from wardledger.operators.audit import IDENTITY_COLUMNS, KeyAudit
from wardledger.operators.graph import resolve_link_chains
from wardledger.operators.groups import join_null_safe, salt_column
from wardledger.operators.similarity import find_similar_pairs


def find_delayed_recodes(audit: KeyAudit) -> DataFrame:
    """Find added codes whose identity was last removed under a different code in an earlier file pair.

    If that pair removed several codes, report the lowest. Exclude the addition if its own code is among them.
    """
    events = audit.unexplained_movements().filter("name_key != '' OR parent_key != ''")
    events = events.withColumn("salt", salt_column(events, "org_code"))
    salted_key = [*IDENTITY_COLUMNS, "pair_no", "salt"]

    # The minimum of this struct is the latest removal, with ties broken by the lowest code.
    removal_struct = "struct(-pair_no AS recency, org_code, pair_no, current_month)"
    earlier_pairs = (
        Window.partitionBy(*IDENTITY_COLUMNS)
        .orderBy("pair_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    latest_removals = (
        events.groupBy(salted_key)
        .agg(expr(f"min(IF(is_gone, {removal_struct}, NULL)) AS removal"))
        .withColumn("removal", F.min("removal").over(earlier_pairs))
        .filter("removal IS NOT NULL")
    )
    additions = (
        events.filter("NOT is_gone")
        .join(latest_removals, salted_key)
        .withColumn("removed_no", col("removal.pair_no"))
    )
    removals = events.filter("is_gone").select(
        "org_code", *IDENTITY_COLUMNS, col("pair_no").alias("removed_no")
    )
    return join_null_safe(
        additions, removals, removals.columns, "left_anti"
    ).selectExpr(
        "org_code AS new_org_code",
        "current_month AS added_month",
        "removal.org_code AS old_org_code",
        "removal.current_month AS removed_month",
        "pair_no - removed_no AS files_apart",
    )


def find_fuzzy_recodes(audit: KeyAudit, max_edits: int = 2) -> DataFrame:
    """Match removed and added codes whose names differ by 1 to ``max_edits`` edits, per file pair and parent."""
    events = audit.unexplained_movements().filter("name_key != '' AND parent_key != ''")
    removed = events.filter("is_gone")
    added = events.filter("NOT is_gone")
    join_keys = ["current_month", "parent_key"]
    name_pairs = find_similar_pairs(
        removed, added, join_keys, "name_key", max_edits
    ).filter("edit_distance > 0")
    previous = removed.selectExpr(
        *join_keys,
        "name_key AS left_text",
        "org_code AS previous_org_code",
        "org_name AS previous_org_name",
    )
    current = added.selectExpr(
        *join_keys,
        "name_key AS right_text",
        "org_code AS current_org_code",
        "org_name AS current_org_name",
    )
    return (
        name_pairs.join(previous, ["left_text", *join_keys])
        .join(current, ["right_text", *join_keys])
        .select(
            "current_month",
            "previous_org_code",
            "current_org_code",
            "previous_org_name",
            "current_org_name",
            "edit_distance",
        )
    )


def resolve_final_successors(audit: KeyAudit) -> DataFrame:
    """Resolve each plain recode to the final code in its chain of subsequent plain recodes."""
    recodes = audit.plain_recodes().dropna(
        subset=["previous_org_code", "current_org_code"]
    )

    # Each recode maps an old code to a new one. Link it to the next recode whose old code is that new code.
    endpoints = recodes.selectExpr(
        "named_struct('org_code', previous_org_code, 'month', current_month, 'is_end', false) AS node",
        "named_struct('org_code', current_org_code, 'month', current_month, 'is_end', true) AS own_end",
        "current_month",
        "stack(2, previous_org_code, true, current_org_code, false) AS (code, leaves)",
    )
    later_rows = (
        Window.partitionBy("code")
        .orderBy(desc("current_month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_recode = last(expr("IF(leaves, node, NULL)"), ignorenulls=True).over(
        later_rows
    )
    links = endpoints.withColumn("target", coalesce(next_recode, "own_end")).filter(
        "NOT leaves"
    )
    return resolve_link_chains(links.select("node", "target")).selectExpr(
        "node.org_code",
        "node.month AS recoded_month",
        "end.org_code AS final_org_code",
        "end.month AS final_month",
        "CAST(hop_count AS INT) AS hop_count",
    )
