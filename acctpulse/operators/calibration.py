"""Score weights refitted to renewal outcomes.

A logistic regression of renewals on the five dimension scores, fitted by Newton's method.
Spark sums the loss, its gradient and its Hessian over all renewals in one aggregation a
step, so only 28 numbers reach the Spark driver however many renewals there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import month_start
from .scoring import DIMENSIONS

#: Days before a renewal at which the account's score is taken.
DAYS_AHEAD = 90


def renewals_with_scores(renewals: DataFrame, scores: DataFrame) -> DataFrame:
    """Decided renewals with the dimension scores (0-1) of their account in the month that
    lies ``DAYS_AHEAD`` days earlier, and ``y``, 1 if renewed."""
    decided = renewals.where(F.col("renewed").isNotNull()).select(
        "account_id", month_start(F.date_sub("renewal_date", DAYS_AHEAD)).alias("month"), F.col("renewed").cast("double").alias("y")
    )
    features = [(F.col(f"{name}_score") / 100.0).alias(name) for name in DIMENSIONS]
    return decided.join(scores.select("account_id", "month", *features), ["account_id", "month"]).select("y", *DIMENSIONS)


def _total(terms: list[Column]) -> Column:
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def _sums(rows: DataFrame, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss, gradient and Hessian of the unpenalised regression at these coefficients."""
    x = [F.lit(1.0), *(F.col(name) for name in DIMENSIONS)]
    z = _total([F.lit(float(w)) * c for w, c in zip(at, x, strict=True)])
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    # ln(1 + exp(z)) in a form that never overflows.
    loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col("y") * z
    n = len(x)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    found = rows.select(loss.alias("loss"), (p - F.col("y")).alias("off"), (p * (1.0 - p)).alias("curve"), *DIMENSIONS).agg(
        F.sum("loss"), *(F.sum(F.col("off") * c) for c in x), *(F.sum(F.col("curve") * x[i] * x[j]) for i, j in pairs)
    ).first()
    hessian = np.zeros((n, n))
    for (i, j), value in zip(pairs, found[n + 1 :], strict=True):
        hessian[i, j] = hessian[j, i] = value
    return found[0], np.array(found[1 : n + 1]), hessian


def fit_logistic(rows: DataFrame, steps: int = 50, tolerance: float = 1e-10) -> np.ndarray:
    """Intercept and weights that minimise the summed log loss plus half the squared weights.

    The minimum is unique. A step that does not lower the loss is halved.
    """
    penalty = np.diag([0.0] + [1.0] * len(DIMENSIONS))

    def at_point(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, hessian = _sums(rows, w)
        return loss + w @ penalty @ w / 2, gradient + penalty @ w, hessian + penalty

    at = np.zeros(len(DIMENSIONS) + 1)
    loss, gradient, hessian = at_point(at)
    for _ in range(steps):
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < tolerance:
            return at - step
        while True:
            found = at_point(at - step)
            if found[0] <= loss + 1e-12 * abs(loss):
                break
            step /= 2
        at, (loss, gradient, hessian) = at - step, found
    raise ArithmeticError(f"the regression did not settle in {steps} steps")


def weight_calibration(renewals: DataFrame, scores: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Fitted and current weight of each dimension, and the number of renewals behind them.

    ``scores`` should know no usage after the month scored. Negative coefficients get weight
    0. Coefficients are NULL when there are no renewals or all have the same outcome.
    """
    rows = renewals_with_scores(renewals, scores).checkpoint()
    used, renewed = rows.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    weights = [None] * len(DIMENSIONS)
    if 0 < renewed < used:
        weights = fit_logistic(rows)[1:].tolist()
    positive = sum(max(w, 0.0) for w in weights if w is not None)
    table = [
        (name, w, percent / 100, max(w, 0.0) / positive if positive else None, used)
        for name, w, percent in zip(DIMENSIONS, weights, cfg.weights_pct, strict=True)
    ]
    columns = "dimension string, coefficient double, current_weight double, fitted_weight double, renewals_used long"
    return renewals.sparkSession.createDataFrame(table, columns)
