"""Hash-based splits and folds, and error metrics computed with one aggregation.

Metrics are written as column aggregates so that several prediction runs are scored in
one pass (``groupBy(run)``), with map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.hashing import hash_bucket, in_hashed_share


def split_side(df: DataFrame, percent: float = 20, seed: int = 0, id_col: str = "id",
               name: str = "side") -> DataFrame:
    """Label rows ``test`` when ``h(seed:id) mod 10000 < 100 * percent``, else ``train``."""
    return df.withColumn(name, F.when(in_hashed_share(F.col(id_col), percent, seed),
                                      F.lit("test")).otherwise(F.lit("train")))


def assign_fold(df: DataFrame, k: int = 5, seed: int = 0, id_col: str = "id",
                name: str = "fold") -> DataFrame:
    """Fold ``h(seed:id) mod k``."""
    return df.withColumn(name, hash_bucket(F.col(id_col), k, seed))


def log_error(y: Column, p: Column) -> Column:
    """``ln(1 + y) - ln(1 + p)``; null when either is at most -1."""
    ok = (p > -1) & (y > -1)
    return F.when(ok, F.log1p(y) - F.log1p(p))


def regression_metrics(df: DataFrame, keys: Sequence[str], label: str = "y",
                       prediction: str = "p") -> DataFrame:
    """Per group: ``rmse``, ``mae``, ``rmsle`` (valid predictions only), ``n`` (non-null
    predictions), ``n_log`` (rows used by rmsle), ``n_invalid`` (predictions <= -1)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    ok = p.isNotNull() & y.isNotNull()
    err = F.when(ok, p - y)
    le = F.when(ok, log_error(y, p))
    aggs = [
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(le * le)).alias("rmsle"),
        F.count(err).alias("n"),
        F.count(le).alias("n_log"),
        F.count_if(ok & (p <= -1)).alias("n_invalid"),
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def rmse_expr(label: str, prediction: str) -> Column:
    d = F.col(prediction) - F.col(label)
    return F.sqrt(F.avg(d * d))


def rmsle_expr(label: str, prediction: str) -> Column:
    le = log_error(F.col(label), F.col(prediction))
    return F.sqrt(F.avg(le * le))
