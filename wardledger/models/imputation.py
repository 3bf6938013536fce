"""Impute attendances for missing months with a multiplicative model: provider size times month level.

Sizes and levels are chosen so that fitted attendances match the reported totals for every provider and every
month. Given the levels, a provider's size is its total divided by the sum of its months' levels. This leaves
one unknown per month, solved with Newton's method: Spark aggregates each iteration's terms across providers,
and only a months-by-months linear system is collected and solved on the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, lit, sort_array

from wardledger.functions.measures import attendances
from wardledger.operators.calendar import date_array, month_position
from wardledger.operators.returns import get_provider_returns
from wardledger.session import checkpointed

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-12.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200


def _newton_terms(patterns: DataFrame, levels: np.ndarray) -> np.ndarray:
    """Sum ``total * outer(share, share)`` over providers, where ``share`` is each month's fraction of the total.

    The row sums are the fitted monthly totals. An entry is positive if any provider reported in both months.
    """
    num_months = len(levels)

    def aggregate_partition(batches):
        terms = np.zeros((num_months, num_months))
        for batch in batches:
            months = batch["month_nos"]
            month_indices = months.flatten().to_numpy() - 1
            shares = np.zeros((len(batch), num_months))
            shares[months.value_parent_indices().to_numpy(), month_indices] = levels[
                month_indices
            ]
            shares /= shares.sum(axis=1, keepdims=True)
            terms += (shares.T * batch["total"].to_numpy()) @ shares
        cells = np.flatnonzero(terms)
        yield pa.record_batch({"cell": cells, "term": terms.flat[cells]})

    terms = np.zeros((num_months, num_months))
    for cell, term in (
        patterns.mapInArrow(aggregate_partition, "cell BIGINT, term DOUBLE")
        .groupBy("cell")
        .sum("term")
        .collect()
    ):
        terms.flat[cell] = term
    return terms


def _find_month_components(terms: np.ndarray) -> np.ndarray:
    """Label each month with the earliest month in its connected component. Months sharing a provider are adjacent."""
    labels = np.arange(len(terms))
    while True:
        next_labels = np.where(terms > 0, labels, len(terms)).min(axis=1)
        if np.array_equal(next_labels, labels):
            return labels
        labels = next_labels


def _fit_levels(
    patterns: DataFrame, totals: np.ndarray, initial_levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each month's fitted level and component. The earliest month of each component keeps its initial level."""
    levels, components = initial_levels, None
    for _ in range(_MAX_ITERATIONS):
        terms = _newton_terms(patterns, levels)
        components = _find_month_components(terms) if components is None else components
        is_free = components != np.arange(len(levels))
        fitted = terms.sum(axis=1)
        step = np.zeros(len(levels))
        step[is_free] = np.linalg.solve(
            (np.diag(fitted) - terms)[np.ix_(is_free, is_free)],
            (totals - fitted)[is_free],
        )

        # Damping large steps this way always improves the fit, so no line search is needed.
        step_range = np.ptp(step)
        levels = levels * np.exp(
            step * (np.log1p(step_range) / step_range if step_range else 1)
        )
        if step_range < _CONVERGENCE_TOLERANCE:
            return levels, components
    raise ArithmeticError(
        f"The month levels did not settle in {_MAX_ITERATIONS} steps."
    )


def impute_missing_months(rows: DataFrame) -> DataFrame:
    """Estimate attendances for each inactive month between a provider's first and last active months.

    Months outside the provider's connected component are skipped because their relative scale is not identifiable.
    """
    returns = checkpointed(
        get_provider_returns(rows, attendances=attendances()).filter("attendances > 0")
    )
    monthly_stats = sorted(
        returns.groupBy("month_start")
        .agg(F.sum("attendances"), avg("attendances"))
        .collect()
    )
    if not monthly_stats:
        return returns.selectExpr(
            "org_code",
            "month_start",
            "CAST(attendances AS DOUBLE) AS estimated_attendances",
        )
    months, totals, means = zip(*monthly_stats, strict=True)

    providers = checkpointed(
        returns.groupBy("org_code").agg(
            sort_array(collect_list(month_position(months))).alias("month_nos"),
            F.sum("attendances").alias("total"),
        )
    )
    # Providers that reported in the same months can be aggregated without changing the fitted levels.
    patterns = checkpointed(
        providers.groupBy("month_nos").agg(F.sum("total").alias("total"))
    )
    levels, components = _fit_levels(
        patterns, np.array(totals, dtype=float), np.array(means)
    )

    return (
        providers.filter("size(month_nos) <= array_max(month_nos) - month_nos[0]")
        .withColumns(
            {
                "months": date_array(months),
                "levels": lit(levels),
                "sets": lit(components),
            }
        )
        .selectExpr(
            "*",
            "total / aggregate(month_nos, 0D, (so_far, no) -> so_far + element_at(levels, no)) AS size",
            "explode(array_except(sequence(month_nos[0], array_max(month_nos)), month_nos)) AS skipped",
        )
        .filter("element_at(sets, skipped) = element_at(sets, month_nos[0])")
        .selectExpr(
            "org_code",
            "element_at(months, skipped) AS month_start",
            "size * element_at(levels, skipped) AS estimated_attendances",
        )
    )
