"""Reports on the reliability of the provider code as a business key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    concat,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    sort_array,
    when,
)

from wardledger.functions.months import month_label
from wardledger.functions.text import first_match, folded, normalized
from wardledger.operators.audit import KeyAudit, with_identity_keys
from wardledger.operators.files import number_files
from wardledger.operators.groups import (
    join_null_safe,
    find_large_groups,
    sample_rows,
    salt_column,
    get_shuffle_partitions,
    with_group_totals,
)
from wardledger.operators.returns import drop_totals
from wardledger.operators.scd2 import (
    ATTRIBUTE_CHANGE,
    NEW_PROVIDER,
    REAPPEARED,
    ProviderMerge,
)
from wardledger.session import checkpointed
from wardledger.sources.csv_files import CSV_SUFFIX

EXPIRED = "Expired"

# Reasons the audit and the dimension can disagree, in evaluation order.
_DISAGREEMENT_REASONS = {
    # The audit reads every file; the dimension loads only those that pass validation.
    "file_refused": "NOT is_loaded",
    # A totals row, a null code, or a provider that appears only in rejected files.
    "never_loaded": "NOT is_known",
    # The code's case or padding changed, which only the audit treats as a different code.
    "code_respelled": "went AND came",
    # The dimension treats the old and the new code as unrelated providers.
    "recode_not_linked": "audit_event LIKE '%recoded%'",
    # The audit has no grace period, so it reported the removal in an earlier file.
    "expiry_after_grace": f"dimension_event = '{EXPIRED}' AND audit_event IS NULL",
    # The audit and the dimension compare this file against different previous files.
    "follows_refused_file": "NOT follows_loaded",
    "grace_month": "went AND dimension_event IS NULL",
    "back_within_grace": "came",
    # Leading whitespace, tabs, and null versus blank count as changes only in the dimension.
    "text_rules_differ": f"audit_event = 'renamed' OR dimension_event = '{ATTRIBUTE_CHANGE}'",
}


def summarize_code_presence(rows: DataFrame) -> DataFrame:
    """For each raw code, return the files containing it, its number of consecutive runs and longest gap in files."""
    files = number_files(rows).select("file_name", "file_no")
    codes = (
        rows.join(files, "file_name")
        .groupBy("org_code")
        .agg(sort_array(collect_set("file_no")).alias("file_numbers"))
        .selectExpr(
            "*",
            "array_min(file_numbers) AS first_no",
            "array_max(file_numbers) AS last_no",
            "transform(file_numbers, (no, i) -> IF(i = 0, 0, no - file_numbers[i - 1] - 1)) AS gaps",
        )
    )
    return (
        codes.join(files.toDF("first_file", "first_no"), "first_no")
        .join(files.toDF("last_file", "last_no"), "last_no")
        .selectExpr(
            "org_code",
            "file_numbers",
            "first_file",
            "last_file",
            "size(array_remove(gaps, 0)) + 1 AS spell_count",
            "array_max(gaps) AS longest_gap",
        )
    )


def find_code_variants(rows: DataFrame) -> DataFrame:
    """Find codes with multiple spellings and return each variant's row count and first and last file.

    The warehouse treats the variants as one provider, while the audit and activity reports treat them as distinct.
    """
    variants = (
        drop_totals(rows)
        .filter("org_code IS NOT NULL")
        .groupBy("org_code")
        .agg(count("*").alias("row_count"), collect_set("file_name").alias("files"))
        .select(
            folded("org_code").alias("code_key"),
            "org_code",
            "row_count",
            array_min("files").alias("first_file"),
            array_max("files").alias("last_file"),
        )
    )
    with_counts = with_group_totals(
        checkpointed(variants), ["code_key"], "org_code", spelling_count=(F.sum, lit(1))
    )
    return with_counts.filter("spelling_count > 1")


def _unpivot_key_values(providers: DataFrame) -> DataFrame:
    """Unpivot each provider row into two ``value`` rows: the code, and the name with its non-null ``parent_key``."""
    return with_identity_keys(providers).selectExpr(
        "file_name",
        "row_id",
        "stack(2, org_code, NULL, name_key, parent_key) AS (value, parent_key)",
    )


def _with_adjacent_rows(values: DataFrame, prefix: str, apart_by: str) -> DataFrame:
    """Add the file name of the value's previous row and a flag for whether its next row is in the same file."""
    window = Window.partitionBy("value", "salt", apart_by).orderBy("file_name")
    has_duplicate = lead("file_name").over(window) == col("file_name")
    return values.withColumns(
        {
            f"{prefix}_last": lag("file_name").over(window),
            f"{prefix}_repeats": has_duplicate,
        }
    )


def _get_key_occurrences(providers: DataFrame) -> DataFrame:
    """Return each row once per candidate key, with its value's ``last_file`` and in-file duplicate flag ``repeats``.

    All three candidates share one shuffle, since partitioning by name also co-locates each identity (name and
    parent). Skewed codes and names are salted, and only their rows have a ``common_value``.
    """
    hot_keys = find_large_groups(
        _unpivot_key_values(sample_rows(providers)), ["value"]
    ).withColumn("is_common", lit(True))
    values = (
        join_null_safe(
            _unpivot_key_values(providers), hot_keys, ["value"], "left"
        ).select(
            "file_name",
            "value",
            "parent_key",
            when(col("is_common"), salt_column(providers, "row_id")).alias("salt"),
        )
        # Use the partition count of three shuffles to keep each task's two sorts small.
        .repartition(3 * get_shuffle_partitions(providers), "value", "salt")
    )
    # Only salted names keep their parent_key through the second sort.
    with_adjacent = _with_adjacent_rows(
        values, "identity", apart_by="parent_key"
    ).withColumns(
        {
            "is_name": isnotnull("parent_key"),
            "parent_key": when(isnotnull("salt"), col("parent_key")),
        }
    )
    occurrences = _with_adjacent_rows(
        with_adjacent, "value", apart_by="is_name"
    ).selectExpr(
        "*",
        "stack(2, IF(is_name, 'name', 'code'), NULL, value_last, value_repeats,"
        " IF(is_name, 'identity', NULL), parent_key, identity_last, identity_repeats)"
        " AS (candidate, qualifier, last_file, repeats)",
    )
    common_value = expr(
        "IF(salt IS NULL, NULL, struct(value, qualifier)) AS common_value"
    )
    return occurrences.dropna(subset="candidate").select(
        "file_name", "candidate", common_value, "last_file", "repeats"
    )


def _count_key_occurrences(providers: DataFrame) -> DataFrame:
    """Compute additive row and value counts per file and candidate key, split by the values' ``last_file``."""
    is_first_in_file = "last_file IS DISTINCT FROM file_name"
    counts = checkpointed(
        _get_key_occurrences(providers)
        .groupBy(
            "file_name",
            "candidate",
            "common_value",
            expr("nvl2(common_value, NULL, last_file) AS last_file"),
        )
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count_if({is_first_in_file}) AS distinct_values"),
            expr(f"count_if({is_first_in_file} AND repeats) AS shared_values"),
        )
    )
    # Salting split each hot key across tasks, so recompute its results here, where it has one row per file.
    hot_key_counts = counts.filter("common_value IS NOT NULL").withColumns(
        {
            "last_file": lag("file_name").over(
                Window.partitionBy("candidate", "common_value").orderBy("file_name")
            ),
            "distinct_values": lit(1),
            "shared_values": expr("int(row_count > 1)"),
        }
    )
    return counts.filter("common_value IS NULL").unionByName(hot_key_counts)


def measure_key_stability(rows: DataFrame) -> DataFrame:
    """Measure per-file uniqueness and stability of the candidate keys: code, name, and name with parent."""
    counts = _count_key_occurrences(drop_totals(rows))
    files = number_files(counts).select("file_name", "previous_file")
    per_file = (
        counts.join(files, "file_name")
        .groupBy("file_name", "candidate")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "distinct_values", "shared_values")
            ),
            expr(
                "sum(IF(last_file = previous_file, distinct_values, 0)) AS kept_values"
            ),
        )
    )
    previous_distinct_count = lag("distinct_values").over(
        Window.partitionBy("candidate").orderBy("file_name")
    )
    return per_file.withColumns(
        {
            "lost_values": previous_distinct_count - col("kept_values"),
            "new_values": when(
                previous_distinct_count.isNotNull(),
                expr("distinct_values - kept_values"),
            ),
        }
    ).drop("kept_values")


def count_parent_transfers(audit: KeyAudit) -> DataFrame:
    """Count codes that moved between parents in consecutive files, with their share of the old parent's codes."""
    transitions = (
        audit.timeline()
        .filter("next_file IS NOT NULL")
        .groupBy(
            col("next_file").alias("current_month"),
            normalized("parent_org").alias("from_parent"),
            when(expr("stays AND parent_changes"), normalized("next_parent")).alias(
                "to_parent"
            ),
        )
        .agg(count("*").alias("moved"))
    )
    with_totals = with_group_totals(
        transitions,
        ["from_parent", "current_month"],
        spread_by="to_parent",
        codes=(F.sum, "moved"),
    )
    return with_totals.filter("to_parent IS NOT NULL").selectExpr(
        *transitions.columns, "moved / codes AS moved_share"
    )


def _extract_audit_events(audit: KeyAudit) -> DataFrame:
    event_conditions = {
        "recoded_from": "is_recode AND is_gone",
        "recoded_to": "is_recode",
        "removed": "is_gone",
    }
    movement_events = audit.matched_movements.select(
        "current_month",
        "org_code",
        "is_gone",
        first_match(event_conditions, "added").alias("audit_event"),
    )
    rename_events = audit.renamed().selectExpr(
        "current_month", "org_code", "'renamed' AS audit_event"
    )
    return movement_events.unionByName(rename_events, allowMissingColumns=True).select(
        col("current_month").alias("file_name"),
        folded("org_code").alias("code_key"),
        "is_gone",
        "audit_event",
    )


def _extract_dimension_events(history: ProviderMerge) -> DataFrame:
    events = history.spans().selectExpr(
        "code_key",
        f"stack(2, valid_from, reason_status, IF(is_expired, valid_to, NULL), '{EXPIRED}')"
        " AS (month_start, dimension_event)",
    )
    file_name = concat(month_label("month_start"), lit(CSV_SUFFIX)).alias("file_name")
    return events.filter("month_start IS NOT NULL").select(
        file_name, "code_key", "dimension_event"
    )


def find_disagreements(audit: KeyAudit, history: ProviderMerge) -> DataFrame:
    """Return each file and normalized code where an audit and a history of the same files differ, with the reason.

    They agree when a rename matches an attribute change, an addition matches a new or reappeared provider, or a
    removal matches an expiry. The first file is excluded because the audit reports no events for it.
    """
    events = (
        _extract_audit_events(audit)
        .unionByName(_extract_dimension_events(history), allowMissingColumns=True)
        .groupBy("code_key", "file_name")
        .agg(
            expr(
                "nullif(array_join(sort_array(collect_set(audit_event)), ', '), '') AS audit_event"
            ),
            expr("max(dimension_event) AS dimension_event"),
            expr("any(is_gone) AS went"),
            expr("any(NOT is_gone) AS came"),
        )
        .withColumn(
            "is_known",
            count("dimension_event").over(Window.partitionBy("code_key")) > 0,
        )
    )
    loaded_files = [batch.source for batch in history.accepted]
    files = audit.files.select(
        "file_name",
        "file_no",
        col("file_name").isin(loaded_files).alias("is_loaded"),
        col("previous_file").isin(loaded_files).alias("follows_loaded"),
    )
    events_match = f"""
        file_no = 1
        OR audit_event = 'renamed' AND dimension_event = '{ATTRIBUTE_CHANGE}'
        OR audit_event = 'added' AND dimension_event IN ('{NEW_PROVIDER}', '{REAPPEARED}')
        OR audit_event = 'removed' AND dimension_event = '{EXPIRED}'
    """
    reason = first_match(_DISAGREEMENT_REASONS, "unexplained").alias("reason")
    return (
        events.join(files, "file_name")
        .filter(f"({events_match}) IS NOT TRUE")
        .select("file_name", "code_key", "audit_event", "dimension_event", reason)
    )
