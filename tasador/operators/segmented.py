"""Age-segmented pricing: per (segment, age band), a cubic ridge of the median unit
price against age.

The points are the exact medians per (segment, band, age) - a table bounded by the
number of distinct ages per segment - and each segment's 4 x 4 penalized least-squares
problem is solved in its own small task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.functions.quantiles import exact_median


def cubic_ridge_points(points: pd.DataFrame, alpha: float = 1.0) -> tuple:
    """Minimize ``sum (m - b0 - b1 a - b2 a^2 - b3 a^3)^2 + alpha (b1^2 + b2^2 + b3^2)``.

    Solved in the scaled basis ``t = a / s`` (same objective, penalty rescaled), as a
    stacked least-squares problem for numerical stability.
    """
    a = points["a"].to_numpy(dtype=float)
    m = points["m"].to_numpy(dtype=float)
    s = max(float(np.max(np.abs(a))), 1.0)
    t = a / s
    design = np.column_stack([np.ones_like(t), t, t * t, t * t * t])
    pen = np.sqrt(alpha) * np.diag([0.0, 1.0 / s, 1.0 / s ** 2, 1.0 / s ** 3])
    lhs = np.vstack([design, pen[1:]])
    rhs = np.concatenate([m, np.zeros(3)])
    c = np.linalg.lstsq(lhs, rhs, rcond=None)[0]
    return tuple(float(c[k] / s ** k) for k in range(4))


def fit_segments(train: DataFrame, keys: list[str], age: str, unit: str,
                 alpha: float = 1.0) -> DataFrame:
    """Per segment: the cubic coefficients ``b0..b3`` and the number of age points
    (with one point the curve is the constant ``b0 = m``)."""
    pts = exact_median(train, keys + [age], unit, "m").withColumnRenamed(age, "a")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        row = {k: pdf[k].iloc[0] for k in keys}
        if len(pdf) == 1:
            coef = (float(pdf["m"].iloc[0]), 0.0, 0.0, 0.0)
        else:
            coef = cubic_ridge_points(pdf, alpha)
        row.update({"b0": coef[0], "b1": coef[1], "b2": coef[2], "b3": coef[3],
                    "points": len(pdf)})
        return pd.DataFrame([row])

    key_types = ", ".join(f"{k} {dict(pts.dtypes)[k]}" for k in keys)
    schema = f"{key_types}, b0 double, b1 double, b2 double, b3 double, points long"
    return pts.select(*keys, "a", "m").groupBy(*keys).applyInPandas(fit, schema)


def curve(age: str = "antiguedad") -> F.Column:
    a = F.col(age).cast("double")
    return F.col("b0") + F.col("b1") * a + F.col("b2") * a * a + F.col("b3") * a * a * a
