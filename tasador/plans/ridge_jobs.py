"""Linear pricing with category indicators: choosing the ridge penalty, and prices from it.

All sums that least squares needs come from one pass over the training rows per kind of sum.
Indicators of categories are never written out: their products with the numeric features are
sums per combination of type, city and province, of which there are as many as places.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import evaluation as Ev
from tasador.plans import model_jobs as M
from tasador.plans import recipes as R
from tasador.session import checkpointed
from tasador.sources import tables as T
from tasador.sources.sinks import write_submission

# Penalties that the search compares.
RIDGE_ALPHAS = (0.05, 0.1, 0.3, 1.0, 3.0, 5.0)
SKEWED = 0.75
FEATURES = M.LINEAR_FEATURES
CATS = T.CATEGORY_COLUMNS


def linear_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``linear_features`` for the listings in a folder."""
    return linear_features(R.listing_frame(spark, folder))


def linear_features(both: DataFrame) -> DataFrame:
    """Rebased-recipe rows of stacked training and test listings with ``y``, the log of one plus the price per metre (null in test
    rows), and numeric features without nulls.

    Features that are skewed over the training rows are logged; nulls then take the mean over
    training and test rows.  Training rows without a finite ``y`` are dropped."""
    rows = checkpointed(R.clean_rebased_frame(both))
    y = F.log1p(F.try_divide("precio", "metros"))
    finite = y.isNotNull() & ~F.isnan(y) & (F.abs(y) != float("inf"))
    rows = rows.withColumn("y", F.when(finite, y)).where(~F.col("is_train") | F.col("y").isNotNull())
    rows = rows.withColumns({f: F.col(f).cast("double") for f in FEATURES})
    skew = rows.where("is_train").agg(*[F.skewness(f).alias(f) for f in FEATURES]).first()
    rows = rows.withColumns({f: F.log1p(f) for f in FEATURES if skew[f] and skew[f] > SKEWED})
    means = rows.agg(*[F.coalesce(F.avg(f), F.lit(0.0)).alias(f) for f in FEATURES]).first()
    return rows.withColumns({f: F.coalesce(f, F.lit(means[f])) for f in FEATURES})


@dataclass
class Moments:
    """Sums of products of all columns (1, numeric features, indicators) and ``y``, by fold."""

    names: list[tuple[str, str | None]]
    products: np.ndarray  # fold, column, column
    with_y: np.ndarray    # fold, column
    squares: np.ndarray   # fold: sum of y squared


def fold_moments(rows: DataFrame, folds: int) -> Moments:
    """The sums over rows with ``fold``, ``y``, features and categories."""
    n = len(FEATURES)
    names: list = [("", None)] + [(f, None) for f in FEATURES]
    columns = [F.lit(1.0), *map(F.col, FEATURES), F.col("y")]
    pairs = [(i, j) for i in range(n + 2) for j in range(i, n + 2)]
    dense = rows.groupBy("fold").agg(*[
        F.sum(columns[i] * columns[j]).alias(f"_{i}_{j}") for i, j in pairs]).collect()
    places = rows.groupBy("fold", *CATS).agg(*[
        F.sum(c).alias(f"_{i}") for i, c in enumerate(columns)]).collect()
    for k, c in enumerate(CATS):
        names += [(c, v) for v in sorted({r[1 + k] for r in places if r[1 + k] is not None})]
    at = {name: i for i, name in enumerate(names)}
    products = np.zeros((folds, len(names), len(names)))
    with_y, squares = np.zeros((folds, len(names))), np.zeros(folds)
    for fold, *sums in dense:
        square = np.zeros((n + 2, n + 2))
        for (i, j), value in zip(pairs, sums):
            square[i, j] = square[j, i] = value
        products[fold, :n + 1, :n + 1] = square[:-1, :-1]
        with_y[fold, :n + 1], squares[fold] = square[:-1, -1], square[-1, -1]
    for fold, kind, city, province, *sums in places:
        own = [at[c, v] for c, v in zip(CATS, (kind, city, province)) if v is not None]
        for i in own:
            products[fold, i, :n + 1] += sums[:-1]
            products[fold, :n + 1, i] += sums[:-1]
            products[fold, i, own] += sums[0]
            with_y[fold, i] += sums[-1]
    return Moments(names, products, with_y, squares)


def solve_ridge(products: np.ndarray, with_y: np.ndarray, alpha: float) -> np.ndarray:
    """Coefficients that minimize squared error plus ``alpha`` times their squares; the first,
    the intercept, is free."""
    penalty = np.full(len(with_y), alpha)
    penalty[0] = 0
    return np.linalg.lstsq(products + np.diag(penalty), with_y, rcond=None)[0]


def cross_validated(moments: Moments, alphas: Sequence[float]) -> list[tuple[float, float]]:
    """For each penalty the mean over folds of the error on a fold not fitted on."""
    found = []
    for alpha in alphas:
        errors = []
        for f, held in enumerate(moments.products):
            if not held[0, 0]:
                continue
            b = solve_ridge(moments.products.sum(axis=0) - held,
                            moments.with_y.sum(axis=0) - moments.with_y[f], alpha)
            total = moments.squares[f] - 2 * b @ moments.with_y[f] + b @ held @ b
            errors.append(np.sqrt(max(total, 0) / held[0, 0]))
        found.append((float(alpha), float(np.mean(errors)) if errors else float("nan")))
    return found


def _searched(rows: DataFrame, folds: int, alphas: Sequence[float]):
    """The sums of the training rows, the error of each penalty, and the best penalty."""
    train = checkpointed(Ev.assign_fold(rows.where("is_train"), folds)
                         .select("fold", "y", *FEATURES, *CATS))
    moments = fold_moments(train, folds)
    errors = cross_validated(moments, alphas)
    return moments, errors, min(errors, key=lambda e: (e[1], e[0]))[0]


def ridge_alpha_search(spark: SparkSession, folder: str, alphas: Sequence[float] = RIDGE_ALPHAS,
                       folds: int = 5) -> DataFrame:
    """Cross-validated error of log unit price for each ridge penalty; ``best`` marks the
    lowest, ties to the smaller penalty."""
    _, errors, best = _searched(linear_rows(spark, folder), folds, alphas)
    return spark.createDataFrame([(a, e, a == best) for a, e in errors],
                                 "alpha double, cv_rmse double, best boolean")


def price_test_rows(rows: DataFrame, alpha: float | str = 5.0) -> tuple[DataFrame, int]:
    """``(id, metros, target)`` of the test rows among ``linear_features`` rows, and the number
    of training rows that the ridge was fitted on."""
    moments, _, best = _searched(rows, 5, RIDGE_ALPHAS if alpha == "best" else (1.0,))
    b = solve_ridge(moments.products.sum(axis=0), moments.with_y.sum(axis=0),
                    best if alpha == "best" else alpha)
    value = F.lit(float(b[0]))
    for f, x in zip(FEATURES, b[1:]):
        value = value + F.col(f) * float(x)
    test = rows.where(~F.col("is_train"))
    for c in CATS:
        codes = [(name[1], float(x)) for name, x in zip(moments.names, b)
                 if name[0] == c and name[1] is not None]
        table = rows.sparkSession.createDataFrame(codes, f"{c} string, _b_{c} double")
        test = test.join(table, c, "left")
        value = value + F.coalesce(f"_b_{c}", F.lit(0.0))
    priced = test.select("id", "metros", (F.col("metros") * F.expm1(value)).alias("target"))
    return priced, int(moments.products[:, 0, 0].sum())


def predict_prices_ridge(spark: SparkSession, folder: str, alpha: float | str = 5.0,
                         out: str | None = None) -> DataFrame:
    """Price test listings by a ridge on log unit price with category indicators.

    ``alpha="best"`` takes the penalty that the search marks.  The price is null without
    metres, and a category that no training row has adds nothing.  With ``out`` the submission
    is written there."""
    priced = price_test_rows(linear_rows(spark, folder), alpha)[0].select("id", "target")
    if out:
        write_submission(priced, out)
    return priced
