"""Logistic regression with an exact, repeatable optimum."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kintrace.session import reliable


def linear(weights: Sequence[float], features: Sequence[str]) -> Column:
    return sum((F.col(f) * float(w) for f, w in zip(features, weights)), F.lit(0.0))


def chance(weights: Sequence[float], features: Sequence[str]) -> Column:
    return 1 / (1 + F.exp(-linear(weights, features)))


def fit_logistic(df: DataFrame, features: Sequence[str], outcome: str, penalty: float = 1.0, tolerance: float = 1e-10) -> list[float]:
    """Weights that minimise the log loss of the boolean `outcome` plus penalty / 2 times the squared weights.

    Newton's method: each step sums loss, gradient and curvature over all rows in
    Spark and solves one small system.  Equal rows are counted together first.  The
    penalty makes the optimum unique, so neither row order nor start matters; without
    rows all weights are 0.
    """
    n = len(features)
    rows = reliable(df.groupBy(*features).agg(F.count(F.when(F.col(outcome), 1)).alias("_yes"), F.count(F.when(~F.col(outcome), 1)).alias("_no")))
    pairs = [(i, j) for i in range(n) for j in range(i, n)]

    def sums(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        s, p = linear(w, features), F.col("_p")
        scored = rows.withColumn("_s", s).withColumn("_p", chance(w, features))
        both = F.col("_yes") + F.col("_no")
        # ln(1 + exp(-|s|)) is shared by both outcomes and never overflows.
        loss = (both * F.log1p(F.exp(-F.abs("_s"))) + F.col("_yes") * F.greatest(-F.col("_s"), F.lit(0.0))
                + F.col("_no") * F.greatest(F.col("_s"), F.lit(0.0)))
        got = scored.agg(F.sum(loss), *[F.sum((both * p - F.col("_yes")) * F.col(f)) for f in features],
                         *[F.sum(both * p * (1 - p) * F.col(features[i]) * F.col(features[j])) for i, j in pairs]).first()
        total, *rest = [v or 0.0 for v in got]
        curve = np.zeros((n, n))
        for (i, j), v in zip(pairs, rest[n:]):
            curve[i, j] = curve[j, i] = v
        return total + penalty / 2 * w @ w, np.array(rest[:n]) + penalty * w, curve + penalty * np.eye(n)

    at, best, step = np.zeros(n), np.inf, np.zeros(n)
    while True:
        loss, slope, curve = sums(at + step)
        if loss > best + 1e-9 * (1 + abs(best)):  # too far: take half the step
            step = step / 2
            continue
        at, best = at + step, loss
        step = -np.linalg.solve(curve, slope)
        if np.abs(step).max() < tolerance:
            return (at + step).tolist()
