"""Entity resolution for providers and parent organisations across code and name changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lead, lit, nullif, when

from wardledger.functions.measures import attendances, breaches
from wardledger.functions.text import normalized
from wardledger.operators.audit import IDENTITY_COLUMNS, with_identity_keys
from wardledger.operators.calendar import following_month, lag_months
from wardledger.operators.graph import connected_components, resolve_link_chains
from wardledger.operators.groups import with_group_totals
from wardledger.operators.returns import (
    filter_rows_with_code_and_month,
    get_provider_returns,
    list_return_months,
)
from wardledger.session import checkpointed


def _shared_identity_edges(returns: DataFrame) -> DataFrame:
    """Return edges between codes that have shared an unambiguous identity.

    An identity is ignored if it is blank or if two codes use it in the same month. The returns are first
    aggregated to one row per identity and month, so a name shared by thousands of codes does not cause skew.
    """
    monthly_identities = (
        with_identity_keys(returns)
        .groupBy(*IDENTITY_COLUMNS, "month_start")
        .agg(expr("count(*) AS holders"), expr("min(org_code) AS org_code"))
    )
    identities = monthly_identities.groupBy(*IDENTITY_COLUMNS).agg(
        expr("max(holders) = 1 AND (name_key != '' OR parent_key != '') AS is_telling"),
        expr("sort_array(collect_set(org_code)) AS codes"),
    )
    return identities.filter("is_telling").selectExpr(
        "codes[0] AS a", "explode(slice(codes, 2, size(codes))) AS b"
    )


def _linked_entity_codes(returns: DataFrame) -> DataFrame:
    """Map each ``org_code`` that is linked to another code to ``entity_code``, the lowest code in its entity."""
    components = checkpointed(connected_components(_shared_identity_edges(returns)))
    labelled = with_group_totals(
        components, ["component"], spread_by="node", entity_code=(F.min, "node")
    )
    return labelled.selectExpr("node AS org_code", "entity_code")


def with_entity_code(df: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Add ``entity_code`` to ``df`` by ``org_code``, resolving entities from the monthly files' ``source_rows``."""
    entity_codes = _linked_entity_codes(
        get_provider_returns(source_rows, "org_name", "parent_org")
    )
    return df.join(entity_codes, "org_code", "left").withColumn(
        "entity_code", coalesce("entity_code", "org_code")
    )


def build_entity_clusters(source_rows: DataFrame) -> DataFrame:
    """Return each code with its entity and that entity's code count, first month and last month."""
    codes = (
        filter_rows_with_code_and_month(source_rows)
        .groupBy("org_code")
        .agg(
            F.min("month_start").alias("own_first"),
            F.max("month_start").alias("own_last"),
        )
    )
    entities = with_group_totals(
        checkpointed(with_entity_code(codes, source_rows)),
        ["entity_code"],
        spread_by="org_code",
        code_count=(F.sum, lit(1)),
        first_month=(F.min, "own_first"),
        last_month=(F.max, "own_last"),
    )
    return entities.select(
        "org_code", "entity_code", "code_count", "first_month", "last_month"
    )


def build_entity_series(source_rows: DataFrame) -> DataFrame:
    """Aggregate monthly activity per entity and add the previous calendar month's attendances."""
    returns = get_provider_returns(
        source_rows, attendances=attendances(), breaches=breaches()
    )
    series = (
        with_entity_code(returns, source_rows)
        .groupBy("entity_code", "month_start")
        .agg(
            count("*").alias("code_count"),
            F.sum("attendances").alias("attendances"),
            F.sum("breaches").alias("breaches"),
        )
    )
    return series.withColumn(
        "previous_attendances", lag_months("attendances", 1, per="entity_code")
    )


def find_successor_parents(source_rows: DataFrame) -> DataFrame:
    """Return each dissolved parent with its successor and the final parent in its succession chain.

    The successor is the parent that took over the most providers from the dissolved parent's last month.
    """
    returns = get_provider_returns(
        source_rows, parent_key=nullif(normalized("parent_org"), lit(""))
    )
    code_window = Window.partitionBy("org_code").orderBy("month_start")
    reports_next_month = lead("month_start").over(code_window) == following_month(
        list_return_months(source_rows)
    )
    transitions = (
        returns.withColumn(
            "successor", when(reports_next_month, lead("parent_key").over(code_window))
        )
        .groupBy("parent_key", "month_start", "successor")
        .agg(count("successor").alias("moved"))
    )
    # The minimum of this struct selects the parent's last month, then the successor with the most codes.
    sort_key = "struct(-unix_date(month_start) AS recency, -moved AS weight, successor, month_start, moved)"
    links = (
        transitions.filter("parent_key IS NOT NULL")
        .groupBy("parent_key")
        .agg(expr(f"min({sort_key}) AS choice"))
        .selectExpr(
            "parent_key AS node",
            "choice.successor AS target",
            "choice.month_start",
            "choice.moved",
        )
        .filter("target IS NOT NULL")
    )
    return resolve_link_chains(links).selectExpr(
        "node AS parent_key",
        "month_start AS last_month",
        "target AS successor",
        "moved",
        "end AS final_parent",
        "CAST(hop_count AS INT) AS hop_count",
    )
