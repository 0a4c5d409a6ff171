"""Weights for a blend of several predictions, fitted to known values.

The mean absolute error of the blend is minimized over weights of at least 0 that sum to 1.
Each step replaces the absolute errors by squares that touch them at the present weights and
lie above them elsewhere, so one pass over the rows gives a small quadratic problem whose
solution never raises the error.  Only sums per pair of predictions reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fitting ends once no weights can lower the error by more than this share of it.
TOLERANCE = 0.0005
# Errors far below this share of the mean error count as squares, which makes the sum smooth.
ROUNDING = 0.0002


def simplex_minimum(square: np.ndarray, linear: np.ndarray, start: np.ndarray,
                    steps: int = 20_000) -> np.ndarray:
    """Weights ``w`` of at least 0 that sum to 1 with the least ``w'Sw / 2 - l'w``: weight
    moves from the worst prediction in use to the best one until the two are level."""
    w = start.copy()
    slope = square @ w - linear
    for _ in range(steps):
        to, used = int(np.argmin(slope)), np.flatnonzero(w > 0)
        source = int(used[np.argmax(slope[used])])
        lead = slope[source] - slope[to]
        if lead <= 1e-12 * max(np.abs(linear).max(), 1e-300):
            break
        bend = square[to, to] + square[source, source] - 2 * square[to, source]
        moved = w[source] if bend * w[source] <= lead else lead / bend
        w[to] += moved
        w[source] = 0.0 if moved == w[source] else w[source] - moved
        slope += moved * (square[:, to] - square[:, source])
    return w / w.sum()


def fit_blend(rows: DataFrame, n: int, steps: int = 100) -> np.ndarray:
    """Weights of ``n`` predictions with the least mean absolute error.

    ``rows`` has ``targets``, an array of ``n`` predictions without nulls, and ``actual``.
    Without rows all weights are equal.  ``rows`` are read once a step.
    """
    weights = np.full(n, 1 / n)
    at = [F.col("targets")[i] for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    rounding = None
    for _ in range(steps):
        error = sum((F.lit(float(w)) * t for w, t in zip(weights, at)), F.lit(0.0)) - F.col("actual")
        if rounding is None:
            mean = rows.agg(F.avg(F.abs(error))).first()[0]
            if not mean:  # no rows, or equal weights that make no error
                return weights
            rounding = ROUNDING * mean
        x = rows.withColumn("_error", error).withColumn(
            "_size", F.sqrt(F.col("_error") * F.col("_error") + F.lit(rounding ** 2)))
        found = x.agg(F.sum("_size"), *[F.sum(F.col("_error") * t / F.col("_size")) for t in at],
                      *[F.sum(F.col("actual") * t / F.col("_size")) for t in at],
                      *[F.sum(at[i] * at[j] / F.col("_size")) for i, j in pairs]).first()
        total, slope = found[0], np.array(found[1:n + 1], float)
        # The error is convex: no weights lie further below than its slope leads.
        if slope @ weights - slope.min() <= TOLERANCE * total:
            break
        square = np.zeros((n, n))
        for (i, j), v in zip(pairs, found[2 * n + 1:]):
            square[i, j] = square[j, i] = v
        weights = simplex_minimum(square, np.array(found[n + 1:2 * n + 1], float), weights)
    return weights
