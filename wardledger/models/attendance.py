"""Attendance trends and forecasts per provider."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    get,
    lit,
    median,
    min_by,
    row_number,
    try_divide,
)

from wardledger.functions.measures import attendances
from wardledger.functions.months import month_sequence
from wardledger.operators.calendar import list_months
from wardledger.operators.returns import get_provider_returns
from wardledger.session import checkpointed

# A provider's level is the median of this many recent returns, which makes it robust to two data entry errors.
RECENT_RETURN_COUNT = 5


def _scaled_covariance(x: str, y: str) -> Column:
    """Return the covariance of two integer columns times n squared. Exact sums avoid precision loss on large values."""
    product_sum = f"count(*) * CAST(sum({x} * {y}) AS DECIMAL(19))"
    sum_product = f"sum({x}) * CAST(sum({y}) AS DECIMAL(19))"
    return expr(f"CAST({product_sum} - {sum_product} AS DOUBLE)")


def fit_linear_trends(rows: DataFrame, min_returns: int = 6) -> DataFrame:
    """Fit a least-squares trend of attendances by calendar month for each provider and predict the next month."""
    returns = get_provider_returns(rows, attendances=attendances()).withColumn(
        "month", month_sequence("month_start")
    )
    trends = returns.groupBy("org_code").agg(
        expr("CAST(count(*) AS INT) AS return_count"),
        expr("avg(attendances) AS mean_attendances"),
        try_divide(
            _scaled_covariance("month", "attendances"),
            _scaled_covariance("month", "month"),
        ).alias("monthly_slope"),
        expr("max(month) + 1 - avg(month) AS months_past_mean"),
    )
    return (
        trends.filter(col("return_count") >= min_returns)
        .withColumn(
            "next_attendances",
            expr("mean_attendances + monthly_slope * months_past_mean"),
        )
        .drop("months_past_mean")
    )


def is_held_out(returns: DataFrame, horizon: int) -> Column:
    """Return a predicate for the holdout period: the last ``horizon`` months present in ``returns``."""
    return col("month_start") >= lit(
        min(list_months(returns)[-horizon:], default=date.max)
    )


def _seasonal_factor(history: DataFrame) -> Column:
    """Return the ratio of attendances to provider medians for each month of the year, excluding outliers."""
    factors = dict(
        history.filter("usual > 0 AND attendances BETWEEN usual / 2 AND usual * 2")
        .groupBy(F.month("month_start"))
        .agg(expr("sum(attendances) / sum(usual)"))
        .collect()
    )
    return get(
        lit([factors.get(month, 1.0) for month in range(1, 13)]),
        F.month("month_start") - 1,
    )


def backtest_forecast(
    rows: DataFrame, horizon: int = 3, min_history: int = 12
) -> DataFrame:
    """Forecast the last ``horizon`` months from earlier data, alongside the actuals and a last-value baseline.

    The forecast is the provider's recent seasonally adjusted level multiplied by a seasonal factor shared by
    all providers.
    """
    returns = checkpointed(get_provider_returns(rows, attendances=attendances()))
    held_out = is_held_out(returns, horizon)
    provider_window = Window.partitionBy("org_code")
    history = (
        returns.filter(~held_out)
        .select(
            "*",
            count("*").over(provider_window).alias("returns"),
            median("attendances").over(provider_window).alias("usual"),
            row_number()
            .over(provider_window.orderBy(desc("month_start")))
            .alias("recency"),
        )
        .filter(col("returns") >= min_history)
    )
    seasonal_factor = _seasonal_factor(history)
    levels = (
        history.filter(col("recency") <= RECENT_RETURN_COUNT)
        .groupBy("org_code")
        .agg(
            min_by("attendances", "recency").alias("baseline"),
            median(col("attendances") / seasonal_factor).alias("level"),
        )
    )
    return (
        returns.filter(held_out)
        .join(levels, "org_code")
        .select(
            "org_code",
            "month_start",
            "attendances",
            "baseline",
            (col("level") * seasonal_factor).alias("forecast"),
        )
    )
