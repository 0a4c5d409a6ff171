"""Scoring and blending prediction runs, and hash-based splits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import evaluation as Ev
from tasador.operators.blending import fit_blend
from tasador.sources import tables as T
from tasador.sources.sinks import write_submission, write_table


def _scored(spark, folder) -> DataFrame:
    """Distinct submission rows joined to the training price of their listing."""
    subs = T.distinct_rows(T.read_table(spark, folder, "submissions"),
                           ["run_name", "id", "target"])
    train = T.train_listings(spark, folder, ["id", "precio"])
    return subs.join(train, "id")


def train_test_split(spark: SparkSession, folder: str, percent: float = 20,
                     seed: int = 0) -> DataFrame:
    """Repeatable holdout of training listings by a hash of the id."""
    if not 0 <= percent <= 100:
        raise ValueError("percent must be within 0..100")
    train = T.train_listings(spark, folder, ["id"])
    return Ev.split_side(train, percent, seed).select("id", "side")


def rmsle(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared log error per prediction run; predictions <= -1 are counted
    as invalid and left out."""
    m = Ev.regression_metrics(_scored(spark, folder), ["run_name"], "precio", "target")
    return m.select("run_name", F.when(F.col("n_log") > 0, F.col("rmsle")).alias("rmsle"),
                    F.col("n_log").alias("n"), "n_invalid")


def rmse_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error and mean absolute error per prediction run."""
    m = Ev.regression_metrics(_scored(spark, folder), ["run_name"], "precio", "target")
    return m.select("run_name", "rmse", "mae", "n")


def mape_accuracy(spark: SparkSession, folder: str, base_run: str = "mean_train") -> DataFrame:
    """``100 - 100 * mean(|p - y| / y)`` per run and its percent improvement over
    ``base_run``."""
    s = _scored(spark, folder).where(F.col("precio") != 0)
    acc = s.groupBy("run_name").agg(
        (F.lit(100.0) - F.lit(100.0) * F.avg(
            F.abs(F.col("target") - F.col("precio")) / F.col("precio"))).alias("accuracy"))
    base = acc.where(F.col("run_name") == base_run).select(F.col("accuracy").alias("_base"))
    out = acc.join(F.broadcast(base), how="left")
    imp = F.when(F.col("_base") != 0,
                 F.lit(100.0) * (F.col("accuracy") - F.col("_base")) / F.col("_base"))
    return out.select("run_name", "accuracy", imp.alias("improvement"))


def residual_analysis(spark: SparkSession, folder: str,
                      run_name: str = "boost_rebased_500") -> DataFrame:
    """Per listing: absolute and log error of one run, flagged above the run's RMSE."""
    s = _scored(spark, folder).where((F.col("run_name") == run_name)
                                     & F.col("target").isNotNull())
    rm = s.agg(Ev.rmse_expr("precio", "target").alias("_rmse"))
    x = s.crossJoin(F.broadcast(rm))
    abs_err = F.abs(F.col("target") - F.col("precio"))
    log_err = F.abs(Ev.log_error(F.col("precio"), F.col("target")))
    return x.select("id", "precio", "target", abs_err.alias("abs_error"),
                    log_err.alias("log_error"), (abs_err > F.col("_rmse")).alias("above_rmse"))


def blend_predictions(spark: SparkSession, folder: str,
                      weights: Mapping[str, float] | None = None,
                      out: str | None = None) -> DataFrame:
    """Weighted sum of several runs' predictions per listing.

    Only listings with a non-null prediction in every run of ``weights`` are kept;
    weights are used as given.  With ``out`` the blend is also written there as a submission.
    """
    w = dict(weights or {"forest_compact_929": 0.4, "boost_rebased_500": 0.6})
    subs = T.distinct_rows(T.read_table(spark, folder, "submissions"),
                           ["run_name", "id", "target"])
    runs = subs.where(F.col("run_name").isin(list(w)) & F.col("target").isNotNull())
    weight = F.lit(0.0)
    for name, value in w.items():
        weight = F.when(F.col("run_name") == name, F.lit(float(value))).otherwise(weight)
    blend = (runs.groupBy("id")
             .agg(F.sum(weight * F.col("target")).alias("target"),
                  F.count_distinct("run_name").alias("_runs"))
             .where(F.col("_runs") == len(w)).select("id", "target"))
    if out:
        write_submission(blend, out)
    return blend


def blend_fitted_weights(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Blend of all runs with the weights that suit known prices best.

    A run without a prediction for a listing takes the mean of the other runs' there;
    listings without any prediction are left out.  Weights are at least 0, sum to 1 and have
    the least mean absolute error over the training listings among those predicted.  With
    ``out`` the blend is written to ``<out>/submission`` and the weight of each run to
    ``<out>/weights``.
    """
    subs = T.read_table(spark, folder, "submissions").select("run_name", "id", "target")
    names = sorted(r.run_name for r in subs.select("run_name").distinct().collect())
    if not names:
        return subs.select("id", "target")
    runs = subs.groupBy("id").agg(*[F.max(F.when(F.col("run_name") == name, F.col("target")))
                                    .alias(f"_{i}") for i, name in enumerate(names)])
    given = F.filter(F.array(*[f"_{i}" for i in range(len(names))]), F.isnotnull)
    runs = (runs.withColumn("_given", given).where(F.size("_given") > 0)
            .withColumn("_mean", F.aggregate("_given", F.lit(0.0), lambda a, b: a + b)
                        / F.size("_given"))
            .select("id", F.array(*[F.coalesce(f"_{i}", "_mean") for i in range(len(names))])
                    .alias("targets")))
    prices = T.train_listings(spark, folder, ["id", F.col("precio").alias("actual")])
    weights = fit_blend(runs.join(prices, "id").select("targets", "actual").checkpoint(), len(names))
    blend = runs.select("id", sum((F.lit(float(w)) * F.col("targets")[i]
                                   for i, w in enumerate(weights)), F.lit(0.0)).alias("target"))
    if out:
        write_submission(blend, f"{out}/submission")
        write_table(spark.createDataFrame([(n, float(w)) for n, w in zip(names, weights)],
                                          "run_name string, weight double"), f"{out}/weights")
    return blend


_SCORED = """WITH s AS (SELECT DISTINCT run_name, id, target FROM submissions),
t AS (SELECT DISTINCT id, precio FROM listings_train),
j AS (SELECT s.run_name, s.id, s.target AS p, t.precio AS y FROM s JOIN t USING (id))"""

TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT id, CASE WHEN ('0x' || substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT
  % 10000 < 2000 THEN 'test' ELSE 'train' END AS side FROM listings_train"""

RMSLE_SQL = _SCORED + """
SELECT run_name,
  sqrt(avg((ln(1 + y) - ln(1 + p))^2) FILTER (WHERE p > -1)) AS rmsle,
  count(*) FILTER (WHERE p > -1) AS n,
  count(*) FILTER (WHERE p <= -1) AS n_invalid
FROM j GROUP BY run_name"""

RMSE_MAE_SQL = _SCORED + """
SELECT run_name, sqrt(avg((p - y)^2)) AS rmse, avg(abs(p - y)) AS mae, count(p) AS n
FROM j GROUP BY run_name"""

MAPE_ACCURACY_SQL = _SCORED + """,
a AS (SELECT run_name, 100 - 100 * avg(abs(p - y) / y) AS accuracy FROM j
      WHERE y <> 0 GROUP BY run_name),
b AS (SELECT accuracy AS base FROM a WHERE run_name = 'mean_train')
SELECT run_name, accuracy,
  CASE WHEN base <> 0 THEN 100 * (accuracy - base) / base END AS improvement
FROM a LEFT JOIN b ON true"""

RESIDUAL_ANALYSIS_SQL = _SCORED + """,
r AS (SELECT * FROM j WHERE run_name = 'boost_rebased_500' AND p IS NOT NULL),
e AS (SELECT sqrt(avg((p - y)^2)) AS rmse FROM r)
SELECT id, y AS precio, p AS target, abs(p - y) AS abs_error,
  CASE WHEN p > -1 THEN abs(ln(1 + p) - ln(1 + y)) END AS log_error,
  abs(p - y) > rmse AS above_rmse
FROM r CROSS JOIN e"""

BLEND_PREDICTIONS_SQL = """
WITH s AS (SELECT DISTINCT run_name, id, target FROM submissions
           WHERE target IS NOT NULL
             AND run_name IN ('forest_compact_929', 'boost_rebased_500'))
SELECT id, sum(CASE WHEN run_name = 'forest_compact_929' THEN 0.4 ELSE 0.6 END * target)
  AS target
FROM s GROUP BY id HAVING count(DISTINCT run_name) = 2"""
