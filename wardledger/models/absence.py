"""Predict whether a provider that missed a month will resume reporting or has closed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, row_number

from wardledger.functions.measures import attendances
from wardledger.models.linear import fit_proportion_model
from wardledger.operators.audit import IDENTITY_COLUMNS, with_identity_keys
from wardledger.operators.calendar import following_month, month_position
from wardledger.operators.groups import with_group_totals
from wardledger.operators.returns import get_provider_returns, list_return_months
from wardledger.session import checkpointed

# An absence is labeled ``came_back`` if the provider reports within this many months after the missed month.
FOLLOW_UP_MONTHS = 2

# To avoid leakage, features only use data available by the end of the missed month.
_FEATURES = {
    "was_replaced": "namesake_arrived AND (name_key != '' OR parent_key != '')",
    "earlier_lapses": "ln(spells)",
    "lapse_rate": "(spells - 1) / returns",
    "tenure": "ln(returns)",
    "size": "ln(1 + attendances)",
}


def _find_spell_boundaries(returns: DataFrame) -> DataFrame:
    """Find the first and last return of each spell of consecutive months, with running return and spell counts."""
    provider_window = Window.partitionBy("org_code").orderBy("month_no")
    return (
        returns.select(
            "*",
            row_number().over(provider_window).alias("returns"),
            lag("month_no").over(provider_window).alias("previous_no"),
            lead("month_no").over(provider_window).alias("next_no"),
        )
        .selectExpr(
            "*",
            "previous_no IS DISTINCT FROM month_no - 1 AS begins",
            "next_no IS DISTINCT FROM month_no + 1 AS ends",
        )
        .filter("begins OR ends")
        .withColumn("spells", count_if("begins").over(provider_window))
    )


def predict_return_probabilities(rows: DataFrame, scored_months: int = 9) -> DataFrame:
    """Return the outcome and predicted probability of resuming for each absence in the last ``scored_months`` months.

    Only months with returns are counted. The model is trained on absences whose outcome was known before the scored
    months. The strongest predictors are previous reporting gaps and a new code with the same name and parent.
    """
    months = list_return_months(rows)
    returns = get_provider_returns(
        rows, "org_name", "parent_org", attendances=attendances()
    )
    boundaries = checkpointed(
        with_identity_keys(
            _find_spell_boundaries(
                returns.withColumn("month_no", month_position(months))
            )
        )
    )

    departures = boundaries.filter("ends").selectExpr(
        "*", "month_no + 1 AS event_no", "false AS is_arrival"
    )
    arrivals = boundaries.filter("begins").selectExpr(
        "*", "month_no AS event_no", "true AS is_arrival"
    )
    events = with_group_totals(
        departures.unionByName(arrivals),
        [*IDENTITY_COLUMNS, "event_no"],
        spread_by="org_code",
        namesake_arrived=(F.max, "is_arrival"),
    ).withColumn("decided_no", col("event_no") + FOLLOW_UP_MONTHS)
    absences = checkpointed(
        events.filter(~col("is_arrival") & (col("decided_no") <= len(months))).select(
            "org_code",
            following_month(months).alias("missed_month"),
            F.expr("(next_no <= decided_no) IS TRUE AS came_back"),
            "event_no",
            "decided_no",
            *(F.expr(expr).alias(name) for name, expr in _FEATURES.items()),
        )
    )

    training_cutoff = len(months) - scored_months
    training = absences.filter(col("decided_no") <= training_cutoff)
    probability = fit_proportion_model(
        training, list(_FEATURES), "came_back", "binomial"
    )
    return absences.filter(col("event_no") > training_cutoff).select(
        "org_code", "missed_month", "came_back", probability.alias("probability")
    )
