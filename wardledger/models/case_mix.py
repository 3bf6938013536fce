"""Case-mix adjustment: expected breach shares and peer groups based on provider size and department mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit

from wardledger.functions.measures import breaches, sum_counts, department_attendances
from wardledger.models.attendance import is_held_out
from wardledger.models.linear import fit_proportion_model
from wardledger.operators.returns import get_provider_returns
from wardledger.schema import ATTENDANCE_COLUMNS, DEPARTMENT_TYPES
from wardledger.session import checkpointed

# Predictors of the breach rate for each department type.
_RATE_FACTORS = {
    "size": "ln(attendances)",
    "winter": "cos(pi() * month(month_start) / 6)",
    "spring": "sin(pi() * month(month_start) / 6)",
}


def predict_breach_shares(rows: DataFrame, horizon: int = 3) -> DataFrame:
    """Return actual and expected breach shares for the last ``horizon`` months, training on earlier months.

    A provider's share is the attendance-weighted mean of its department breach rates. The model is therefore
    linear in the department shares, with interaction terms for size and season.
    """
    counts = {name: sum_counts([name]) for name in ATTENDANCE_COLUMNS}
    returns = checkpointed(
        get_provider_returns(rows, breaches=breaches(), **counts)
        .withColumn("attendances", F.expr(" + ".join(counts)))
        .filter("attendances > 0")
    )
    features = {f"{name}_share": f"{name} / attendances" for name in counts}
    for dept_type in DEPARTMENT_TYPES:
        share = f"(att_{dept_type} + att_booked_{dept_type}) / attendances"
        features |= {
            f"{dept_type}_{name}": f"{share} * {factor}"
            for name, factor in _RATE_FACTORS.items()
        }
    examples = returns.selectExpr(
        "org_code",
        "month_start",
        "least(breaches / attendances, 1) AS breach_share",
        *(f"{expr} AS {name}" for name, expr in features.items()),
    )
    held_out = is_held_out(returns, horizon)
    expected = fit_proportion_model(
        examples.filter(~held_out), list(features), "breach_share", "gaussian"
    )
    return examples.filter(held_out).select(
        "org_code", "month_start", "breach_share", expected.alias("expected_share")
    )


def cluster_peer_groups(
    rows: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each active provider's department shares and log size, and its k-means cluster on those four features."""
    dept_counts = {
        dept_type: department_attendances(dept_type) for dept_type in DEPARTMENT_TYPES
    }
    profiles = checkpointed(
        get_provider_returns(rows, **dept_counts)
        .groupBy("org_code")
        .agg(
            count("*").alias("returns"),
            *(F.sum(dept_type).alias(dept_type) for dept_type in dept_counts),
        )
        .withColumn("attendances", F.expr(" + ".join(dept_counts)))
        .filter("attendances > 0")
        .selectExpr(
            "org_code",
            *(
                f"{dept_type} / attendances AS {dept_type}_share"
                for dept_type in dept_counts
            ),
            "log10(attendances / returns) AS log_size",
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("peer_group", lit(0))
    points = profiles.withColumn(
        "features", array_to_vector(array(*profiles.columns[1:]))
    )
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=50,
        tol=5e-3,
        solver="row",
        predictionCol="peer_group",
    ).fit(points)
    return model.transform(points).drop("features")
