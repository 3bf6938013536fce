"""A dry run of the merge, for staging tables and dimensions that may fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from wardledger.functions.months import month_gap, month_label
from wardledger.functions.text import text_differs, first_match
from wardledger.operators.gates import profile_months
from wardledger.operators.groups import with_group_totals
from wardledger.operators.scd2 import DEFAULT_RULES, MergeRules


def plan_actions(
    staged: DataFrame, dimension: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return each provider's planned merge action for the latest staged month, with its old and new attributes.

    ``action`` is ``new``, ``reappeared``, ``changed``, ``seen``, ``grace`` or ``expired``. A duplicate code
    appears once per combination of staged row and current version, so the plan also exposes duplicates.
    """
    month = lit(profile_months(staged).first().month_start).cast("date")
    code_key = rules.compare("org_code").alias("code_key")
    incoming = staged.filter(
        (col("report_month") == month_label(month)) & isnotnull("org_code")
    ).select(
        code_key,
        col("org_name").alias("new_name"),
        col("parent_org").alias("new_parent"),
    )
    versions = dimension.select(
        code_key,
        "provider_key",
        col("org_name").alias("old_name"),
        col("parent_org").alias("old_parent"),
        "is_current",
        "last_seen_month",
    )

    # Spark can split a skewed key in an inner join but not a full outer join, so find unmatched rows separately.
    changed = text_differs("old_name", "new_name", rules.compare) | text_differs(
        "old_parent", "new_parent", rules.compare
    )
    matched = incoming.join(versions.filter("is_current"), "code_key").withColumn(
        "action", first_match({"changed": changed}, "seen")
    )
    combined = with_group_totals(
        incoming.unionByName(versions, allowMissingColumns=True),
        ["code_key"],
        spread_by=struct("provider_key", "new_name", "new_parent"),
        is_offered=(F.max, isnull("provider_key")),
        has_current=(F.max, "is_current"),
    )
    unmatched_action = first_match(
        {
            "new": "has_current IS NULL",
            "reappeared": "NOT has_current",
            "expired": month_gap("last_seen_month", month) >= rules.expiry_gap,
        },
        "grace",
    )
    unmatched = combined.filter(
        "IF(provider_key IS NULL, has_current IS NOT TRUE, is_current AND NOT is_offered)"
    ).withColumn("action", unmatched_action)

    columns = [
        "code_key",
        "action",
        "provider_key",
        "old_name",
        "old_parent",
        "new_name",
        "new_parent",
    ]
    return matched.select(columns).unionByName(unmatched.select(columns))
