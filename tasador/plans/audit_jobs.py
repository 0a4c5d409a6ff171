"""Checks of asking prices and of the price model, by prices from models that never saw them.

Listings are held out in parts, by fold or by year.  Each part in turn takes the place of the
test listings, without its prices, and is cleaned and priced by the linear price model as test
listings are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.functions.quantiles import exact_median, exact_quantiles
from tasador.operators import evaluation as Ev
from tasador.plans import recipes as R
from tasador.plans import ridge_jobs as J
from tasador.session import checkpointed
from tasador.sources import tables as T

# Parts that are cleaned and fitted at the same time.
PARALLEL_FITS = 4
# Ratios that a property type needs for a price range of its own.
TYPE_RATIOS = 100


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return T.train_listings(spark, folder, R.NUMERIC_RECIPE_COLUMNS).withColumn(
        "precio", F.col("precio").cast("double"))


def held_out_prices(listings: DataFrame, part: str, parts: Sequence[int],
                    fitted_on: Callable[[int], Column], alpha: float) -> DataFrame:
    """``(part, id, metros, target)`` for the listings of each part, priced by a model of the
    listings for which ``fitted_on(part)`` holds.  A part is left out if cleaning leaves no row
    to fit on."""
    def priced(p: int) -> DataFrame | None:
        held = (F.col(part) == p)
        both = (listings.where(held | fitted_on(p)).withColumn("is_train", ~held)
                .withColumn("precio", F.when(~held, F.col("precio"))).drop(part))
        prices, fitted = J.price_test_rows(J.linear_features(both), alpha)
        return prices.select(F.lit(p).cast("int").alias(part), "id", "metros", "target") \
            if fitted else None

    none = listings.sparkSession.createDataFrame(
        [], f"{part} int, id long, metros double, target double")
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        for prices in pool.map(priced, parts):
            none = none if prices is None else none.union(prices)
    return none


def audit_asking_prices(spark: SparkSession, folder: str, m: float = 1.0, alpha: float = 5.0,
                        folds: int = 5) -> DataFrame:
    """Every training listing with the price expected of it and whether its own is suspect.

    ``expected`` comes from a model of the other folds and is null without metres.  ``ratio`` is
    the asking price over it, null unless both are positive.  A listing is suspect if the log of
    its ratio is more than ``m`` times the root mean square of all of them."""
    listings = checkpointed(Ev.assign_fold(_listings(spark, folder), folds))
    prices = held_out_prices(listings, "fold", range(folds), lambda f: F.col("fold") != f, alpha)
    expected = prices.select("id", F.when(F.col("metros") != 0, F.col("target")).alias("expected"))
    both_positive = (F.col("precio") > 0) & (F.col("expected") > 0)
    rows = checkpointed(listings.select("id", "fold", "precio").join(expected, "id", "left")
                        .withColumn("ratio", F.when(both_positive,
                                                    F.col("precio") / F.col("expected"))))
    spread = rows.agg(F.sqrt(F.avg(F.log("ratio") ** 2))).first()[0]
    suspect = F.abs(F.log("ratio")) > F.lit(m * (spread or 0.0))
    return rows.withColumn("suspect", F.coalesce(suspect, F.lit(False)))


def backtest_by_year(spark: SparkSession, folder: str, alpha: float = 5.0) -> DataFrame:
    """Errors of pricing each year's listings by a model of all earlier years.

    Per year: listings with a price, mean absolute error, the error of the earlier years' mean
    price, and the median of asking price over target, above 1 when prices have outgrown the
    model."""
    listings = checkpointed(_listings(spark, folder).withColumn("anio", F.year("fecha")))
    totals = (listings.where("anio is not null").groupBy("anio")
              .agg(F.count("precio"), F.sum("precio")).orderBy("anio").collect())
    prices = held_out_prices(listings, "anio", [t[0] for t in totals[1:]],
                             lambda year: F.col("anio") < year, alpha)
    means, count, total = [], 0, 0.0
    for year, n, prices_of_year in totals:
        means.append((year, total / count if count else None))
        count, total = count + n, total + (prices_of_year or 0.0)
    mean = spark.createDataFrame(means, "anio int, mean double")
    rows = checkpointed(prices.drop("metros").join(listings.select("id", "precio"), "id")
                        .join(F.broadcast(mean), "anio"))
    priced = F.col("target").isNotNull()
    errors = rows.groupBy("anio").agg(
        F.count("target").alias("n"),
        F.avg(F.abs(F.col("target") - F.col("precio"))).alias("mae"),
        F.avg(F.when(priced, F.abs(F.col("mean") - F.col("precio")))).alias("baseline_mae"))
    ratios = exact_median(rows.where("target > 0"), ["anio"], F.col("precio") / F.col("target"),
                          "median_ratio", "_n")
    return errors.join(ratios.drop("_n"), "anio", "left")


def price_ranges(spark: SparkSession, folder: str, c: float = 0.8, alpha: float = 5.0) -> DataFrame:
    """A price range for every test listing that should hold the share ``c`` of asking prices.

    The model's price is multiplied by quantiles of the ratios that ``audit_asking_prices`` finds
    for listings of the same type; a type with fewer than ``TYPE_RATIOS`` takes those of all."""
    kind, shares = "tipodepropiedad", [(1 - c) / 2, (1 + c) / 2]
    ratios = checkpointed(audit_asking_prices(spark, folder, alpha=alpha).select("id", "ratio")
                          .join(T.train_listings(spark, folder, ["id", kind]), "id"))
    overall = exact_quantiles(ratios, [], "ratio", shares).toDF("lo", "hi", "n").first()
    of_type = (exact_quantiles(ratios.where(F.col(kind).isNotNull()), [kind], "ratio", shares)
               .toDF(kind, "lo", "hi", "n").where(F.col("n") >= TYPE_RATIOS))
    prices = J.predict_prices_ridge(spark, folder, alpha)
    rows = (T.test_listings(spark, folder, ["id", kind]).join(prices, "id", "left")
            .join(of_type, kind, "left"))
    bounds = [F.when(F.col("target") > 0, F.col("target") * F.coalesce(
        F.col(name), F.lit(overall[name] if overall else None).cast("double")))
        for name in ("lo", "hi")]
    return rows.select("id", kind, bounds[0].alias("low"), "target", bounds[1].alias("high"))
