"""Linear models fitted from sufficient statistics.

Least squares, ridge and lasso depend on the data only through the moments
``n, sum x, sum y, X'X, X'y, y'y``.  One Spark aggregation computes them (per group when
needed, e.g. per cross-validation fold); the d x d system is then solved on the driver,
where its size depends only on the number of features.  Linear SVR (epsilon-insensitive
loss) is solved by iteratively reweighted least squares: one weighted moment
aggregation per iteration over a persisted table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    """``prediction = intercept + sum(coef_i * x_i)``; nulls take ``fill`` values."""

    features: list[str]
    intercept: float
    coefficients: np.ndarray
    fill: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for f, b in zip(self.features, self.coefficients):
            x = F.col(f).cast("double")
            if f in self.fill:
                x = F.coalesce(x, F.lit(float(self.fill[f])))
            expr = expr + F.lit(float(b)) * x
        return expr

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return df.withColumn(name, self.prediction())

    def coefficient_table(self, spark: SparkSession, intercept_name: str = "intercept") -> DataFrame:
        rows = [(f, float(b)) for f, b in zip(self.features, self.coefficients)]
        rows.append((intercept_name, float(self.intercept)))
        return spark.createDataFrame(rows, "feature string, coefficient double")


def moments(df: DataFrame, features: Sequence[str], label: str,
            weight: str | Column | None = None, group: str | None = None,
            extra: dict | None = None) -> dict:
    """Weighted moments per group, collected as NumPy arrays.

    Returns ``{group_value: {"n", "sx", "sy", "sxx", "sxy", "syy", **extra}}`` (key
    ``None`` without a group); ``extra`` maps names to columns whose sums are added.
    Each partition computes its cross products with NumPy and emits one row per
    (group, entry); a grouped sum adds the partitions up, so the work is one pass and
    what reaches the driver is bounded by groups x features^2.  Rows with a null label
    or feature are expected to be removed or filled beforehand.
    """
    feats = list(features)
    d = len(feats)
    extra = dict(extra or {})
    w = F.lit(1.0) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    cols = [F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(feats)]
    cols += [F.col(label).cast("double").alias("_y"), w.cast("double").alias("_w")]
    cols += [e.cast("double").alias(f"_e{j}") for j, e in enumerate(extra.values())]
    if group:
        cols = [F.col(group).alias("_g")] + cols
    x = df.select(*cols)
    gtype = dict(x.dtypes).get("_g", "string")
    ne = len(extra)

    def partials(batches):
        import numpy as np
        import pandas as pd
        acc = {}
        for pdf in batches:
            keys = pdf["_g"] if group else pd.Series(0, index=pdf.index)
            for key, part in pdf.groupby(keys, dropna=False, sort=False):
                xm = part[[f"_x{i}" for i in range(d)]].to_numpy(dtype=float)
                y = part["_y"].to_numpy(dtype=float)
                wt = part["_w"].to_numpy(dtype=float)
                a = np.column_stack([xm, y, np.ones(len(y))])
                g = (a * wt[:, None]).T @ a
                ex = [float(part[f"_e{j}"].sum()) for j in range(ne)]
                k = None if (group and pd.isna(key)) else key
                prev = acc.get(k)
                acc[k] = (g, ex) if prev is None else (prev[0] + g, [u + v for u, v in zip(prev[1], ex)])
        rows = []
        for k, (g, ex) in acc.items():
            vals = list(g.ravel()) + ex
            rows.extend((k, i, float(v)) for i, v in enumerate(vals))
        out = pd.DataFrame(rows, columns=["_g", "k", "v"])
        if not group:
            out = out.drop(columns=["_g"])
        yield out

    schema = ("_g " + gtype + ", " if group else "") + "k int, v double"
    part = x.mapInPandas(partials, schema)
    keys = ["_g", "k"] if group else ["k"]
    rows = part.groupBy(*keys).agg(F.sum("v").alias("v")).collect()
    size = (d + 2) * (d + 2)
    by_group: dict = {}
    for r in rows:
        gk = r["_g"] if group else None
        by_group.setdefault(gk, np.zeros(size + ne))[r["k"]] = r["v"]
    out = {}
    for gk, vec in by_group.items():
        g = vec[:size].reshape(d + 2, d + 2)
        out[gk] = {"n": float(g[d + 1, d + 1]), "sy": float(g[d, d + 1]),
                   "syy": float(g[d, d]), "sx": g[:d, d + 1].copy(),
                   "sxy": g[:d, d].copy(), "sxx": g[:d, :d].copy(),
                   **{name: float(vec[size + j]) for j, name in enumerate(extra)}}
    return out


def combine(parts: Sequence[dict], sign: Sequence[float] | None = None) -> dict:
    """Sum (or difference, with ``sign``) of moment dictionaries."""
    sign = sign or [1.0] * len(parts)
    keys = ["n", "sy", "syy", "sx", "sxy", "sxx"]
    return {k: sum(s * p[k] for s, p in zip(sign, parts)) for k in keys}


def centered(m: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Centred cross products ``(Sxx, Sxy, mean_x, mean_y)``."""
    n = m["n"]
    mx, my = m["sx"] / n, m["sy"] / n
    sxx = m["sxx"] - n * np.outer(mx, mx)
    sxy = m["sxy"] - n * mx * my
    return sxx, sxy, mx, my


def solve_ridge(m: dict, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """Minimize ``sum (y - b0 - x.b)^2 + alpha |b|^2`` (intercept unpenalized)."""
    sxx, sxy, mx, my = centered(m)
    a = sxx + alpha * np.eye(len(mx))
    try:
        b = np.linalg.solve(a, sxy)
    except np.linalg.LinAlgError:
        b = np.linalg.lstsq(a, sxy, rcond=None)[0]
    return float(my - mx @ b), b


def solve_lasso(m: dict, alpha: float, tol: float = 1e-13, max_sweeps: int = 200000
                ) -> tuple[float, np.ndarray]:
    """Minimize ``(1 / 2n) sum (y - b0 - x.b)^2 + alpha |b|_1`` by coordinate descent
    on the centred Gram matrix."""
    sxx, sxy, mx, my = centered(m)
    n = m["n"]
    c, r = sxx / n, sxy / n
    d = len(r)
    b = np.zeros(d)
    diag = np.diag(c).copy()
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(d):
            if diag[j] <= 0:
                continue
            rho = r[j] - c[j] @ b + c[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            delta = max(delta, abs(new - b[j]) * np.sqrt(diag[j]))
            b[j] = new
        if delta < tol * max(1.0, np.sqrt(np.sum(r * r))):
            break
    return float(my - mx @ b), b


def lasso_objective(m: dict, b0: float, b: np.ndarray, alpha: float) -> float:
    """``(1 / 2n) SSE + alpha |b|_1`` from moments."""
    n = m["n"]
    sse = sse_from_moments(m, b0, b)
    return sse / (2 * n) + alpha * float(np.abs(b).sum())


def sse_from_moments(m: dict, b0: float, b: np.ndarray) -> float:
    """``sum (y - b0 - x.b)^2`` expanded in moments."""
    n = m["n"]
    return float(m["syy"] - 2 * b0 * m["sy"] - 2 * b @ m["sxy"] + n * b0 * b0
                 + 2 * b0 * (b @ m["sx"]) + b @ m["sxx"] @ b)


def fill_means(df: DataFrame, features: Sequence[str]) -> dict:
    """Mean of each feature over its non-null values (one aggregation)."""
    row = df.agg(*[F.avg(f).alias(f) for f in features]).collect()[0]
    return {f: (row[f] if row[f] is not None else 0.0) for f in features}


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str,
                      alpha: float = 0.0, fill: dict | None = None) -> LinearModel:
    """Ordinary least squares (or ridge with ``alpha``) with an unpenalized intercept.

    ``fill`` maps features to values that replace their nulls before fitting and
    scoring (e.g. training means).
    """
    feats = list(features)
    fill = dict(fill or {})
    x = df.select(*[F.coalesce(F.col(f).cast("double"), F.lit(float(fill[f]))).alias(f)
                    if f in fill else F.col(f).cast("double").alias(f) for f in feats],
                  F.col(label).cast("double").alias(label))
    m = moments(x, feats, label)[None]
    b0, b = solve_ridge(m, alpha)
    return LinearModel(feats, b0, b, fill)


def fit_lasso(df: DataFrame, features: Sequence[str], label: str, alpha: float) -> LinearModel:
    m = moments(df, list(features), label)[None]
    b0, b = solve_lasso(m, alpha)
    return LinearModel(list(features), b0, b + 0.0)


def choose_lasso_alpha(df: DataFrame, features: Sequence[str], label: str,
                       alphas: Sequence[float], fold: str) -> tuple[float, dict]:
    """Pick the alpha with the lowest cross-validated squared error.

    Moments are aggregated once per fold; each fold's fit uses the other folds' moments
    and is scored on its own moments, so the search costs one pass over the data.
    """
    per = moments(df, list(features), label, group=fold)
    total = combine(list(per.values()))
    scores = {}
    for a in alphas:
        sse = 0.0
        for m in per.values():
            fit = combine([total, m], [1.0, -1.0])
            b0, b = solve_lasso(fit, a)
            sse += sse_from_moments(m, b0, b)
        scores[a] = sse / total["n"]
    best = min(alphas, key=lambda a: (scores[a], -a))
    return best, scores


def fit_linear_svr(df: DataFrame, features: Sequence[str], label: str, c: float = 1.0,
                   max_iter: int = 40, rel_tol: float = 1e-6) -> tuple[LinearModel, float]:
    """Minimize ``0.5 |w|^2 + C sum |y - b - x.w|`` (epsilon 0) by iteratively
    reweighted least squares.

    Each iteration aggregates weighted moments with weights ``1 / max(|r|, delta)``
    from the current residuals r and solves the (d + 1) system; the objective at the
    current point comes from the same pass.  The current coefficients travel as a
    broadcast one-row table, so every iteration runs the same generated code.  ``df``
    should be persisted by the caller.  Returns the model with the lowest objective
    seen and that objective.
    """
    feats = list(features)
    d = len(feats)
    spark = df.sparkSession
    m0 = moments(df, feats, label)[None]
    b0, w = solve_ridge(m0, 1.0 / (2 * c) if c > 0 else 0.0)
    scale = max(abs(m0["sy"] / max(m0["n"], 1.0)), 1.0)
    delta = 1e-9 * scale
    schema = ", ".join(["_b0 double"] + [f"_w{i} double" for i in range(d)])
    r = F.col(label).cast("double") - F.col("_b0")
    for i, f in enumerate(feats):
        r = r - F.col(f"_w{i}") * F.col(f).cast("double")
    u = F.lit(1.0) / F.greatest(F.abs(r), F.lit(delta))
    best = (np.inf, b0, w)
    prev = np.inf
    for _ in range(max_iter):
        params = spark.createDataFrame([tuple([float(b0)] + [float(v) for v in w])], schema)
        x = df.crossJoin(F.broadcast(params)).select(*feats, label, u.alias("_u"),
                                                     F.abs(r).alias("_ar"))
        m = moments(x, feats, label, weight="_u", extra={"l1": F.col("_ar")})[None]
        obj = 0.5 * float(w @ w) + c * float(m["l1"] or 0.0)
        if obj < best[0]:
            best = (obj, b0, w.copy())
        if np.isfinite(prev) and abs(prev - obj) <= rel_tol * max(abs(obj), 1.0):
            break
        prev = obj
        a = np.zeros((d + 1, d + 1))
        a[:d, :d] = c * m["sxx"] + np.eye(d)
        a[:d, d] = a[d, :d] = c * m["sx"]
        a[d, d] = c * m["n"]
        rhs = np.concatenate([c * m["sxy"], [c * m["sy"]]])
        try:
            sol = np.linalg.solve(a, rhs)
        except np.linalg.LinAlgError:
            sol = np.linalg.lstsq(a, rhs, rcond=None)[0]
        w, b0 = sol[:d], float(sol[d])
    obj, b0, w = best
    return LinearModel(feats, b0, w), obj


def svr_objective(df: DataFrame, model: LinearModel, label: str, c: float = 1.0) -> float:
    """``0.5 |w|^2 + C sum |y - prediction|`` over ``df``."""
    l1 = df.agg(F.sum(F.abs(F.col(label) - model.prediction())).alias("l1")).collect()[0].l1
    return 0.5 * float(model.coefficients @ model.coefficients) + c * float(l1 or 0.0)
