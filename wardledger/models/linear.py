"""Linear and logistic regression with predictions returned as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, greatest, least, lit

# Keeps the weights finite when features are collinear or separate the classes perfectly.
_RIDGE_PENALTY = 1e-4
# Round weights to this many significant digits so results do not depend on the summation order across tasks.
_WEIGHT_DIGITS = 9


def fit_proportion_model(
    training: DataFrame, features: Sequence[str], label: str, family: str
) -> Column:
    """Fit a model for a label between 0 and 1 and return its prediction as a column expression.

    ``family`` is ``gaussian`` for a proportion or ``binomial`` for a binary label. If the label or all features
    are constant, the prediction falls back to the label mean, or to 0.5 if there are no training rows.
    """
    examples = training.selectExpr(
        *(f"CAST({name} AS DOUBLE) AS {name}" for name in [label, *features])
    )
    label_mean, label_varies, *feature_varies = examples.selectExpr(
        f"avg({label})", *(f"min({name}) < max({name})" for name in examples.columns)
    ).first()
    varying_features = [
        name for name, varies in zip(features, feature_varies, strict=True) if varies
    ]
    if not (label_varies and varying_features):
        return lit(0.5 if label_mean is None else label_mean)

    estimator = GeneralizedLinearRegression(
        family=family, labelCol=label, regParam=_RIDGE_PENALTY, tol=1e-3
    )
    model = estimator.fit(
        examples.select(
            label, array_to_vector(array(*varying_features)).alias("features")
        )
    )
    terms = zip(
        [model.intercept, *model.coefficients], ["1", *varying_features], strict=True
    )
    score = expr(
        " + ".join(
            f"{weight:.{_WEIGHT_DIGITS - 1}e} * CAST({name} AS DOUBLE)"
            for weight, name in terms
        )
    )
    if family == "binomial":
        return 1 / (1 + exp(-score))
    return least(greatest(score, lit(0.0)), lit(1.0))
