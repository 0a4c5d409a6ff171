"""Numeric feature jobs: imputation, scaling, log transforms, powers, currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import features as Fe
from tasador.sources import tables as T

NUMS = T.COUNT_COLUMNS


def _both_numeric(spark, folder):
    return T.both_listings(spark, folder, ["id"] + NUMS)


def impute_statistic(spark: SparkSession, folder: str, strategy: str = "mean") -> DataFrame:
    """Fill numeric nulls of both tables with a statistic learned on training rows."""
    both = _both_numeric(spark, folder)
    stats = Fe.fit_fill_values(both.where("is_train"), NUMS, strategy)
    return Fe.apply_fill_values(both, stats, NUMS).select("id", "is_train", *NUMS)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and scale numeric columns with training mean and population deviation."""
    both = _both_numeric(spark, folder)
    stats = Fe.fit_standardizer(both.where("is_train"), NUMS)
    return Fe.apply_standardizer(both, stats, NUMS).select("id", "is_train", *NUMS)


def log_skewed_features(spark: SparkSession, folder: str, threshold: float = 0.75) -> DataFrame:
    """ln(1 + x) of each numeric column whose training skewness exceeds ``threshold``."""
    both = _both_numeric(spark, folder)
    skew = Fe.fit_skewness(both.where("is_train"), NUMS)
    return Fe.apply_log_skewed(both, skew, NUMS, threshold).select("id", "is_train", *NUMS)


def skewed_column_names(spark: SparkSession, folder: str, threshold: float = 0.75) -> DataFrame:
    """Names of the columns ``log_skewed_features`` transforms."""
    train = T.train_listings(spark, folder, ["id"] + NUMS)
    return (Fe.skewness_table(train, NUMS, threshold).where("skewed")
            .select("column_name"))


def polynomial_features(spark: SparkSession, folder: str, column: str = "antiguedad") -> DataFrame:
    """Powers one to three of a numeric column of the training listings."""
    train = T.train_listings(spark, folder, ["id", column])
    return Fe.polynomial(train, column).select("id", "p1", "p2", "p3")


def convert_currency(spark: SparkSession, folder: str, rate: float = 19.54) -> DataFrame:
    """Training prices in dollars at ``rate`` pesos per dollar."""
    if not rate > 0:
        raise ValueError("rate must be positive")
    train = T.train_listings(spark, folder, ["id", "precio"])
    return train.select("id", "precio", (F.col("precio") / F.lit(rate)).alias("precio_usd"))


_BOTH_NUM = """WITH bt AS (
  SELECT DISTINCT id, true AS is_train, antiguedad, habitaciones, garages, banos,
         metroscubiertos, metrostotales, idzona FROM listings_train
  UNION ALL
  SELECT DISTINCT id, false, antiguedad, habitaciones, garages, banos,
         metroscubiertos, metrostotales, idzona FROM listings_test)"""

IMPUTE_STATISTIC_SQL = _BOTH_NUM + """,
s AS (SELECT """ + ", ".join(f"avg({c}) AS {c}" for c in NUMS) + """
      FROM bt WHERE is_train)
SELECT id, is_train, """ + ", ".join(f"coalesce(b.{c}, s.{c}) AS {c}" for c in NUMS) + """
FROM bt b CROSS JOIN s"""

STANDARDIZE_SQL = _BOTH_NUM + """,
s AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 "
    f"ELSE stddev_pop({c}) END AS s_{c}" for c in NUMS) + """
      FROM bt WHERE is_train)
SELECT id, is_train, """ + ", ".join(f"(b.{c} - m_{c}) / s_{c} AS {c}" for c in NUMS) + """
FROM bt b CROSS JOIN s"""

LOG_SKEWED_FEATURES_SQL = _BOTH_NUM + """,
m AS (SELECT """ + ", ".join(f"avg({c}) AS mu_{c}" for c in NUMS) + """ FROM bt WHERE is_train),
c AS (SELECT """ + ", ".join(
    f"avg(({c} - mu_{c})^2) AS m2_{c}, avg(({c} - mu_{c})^3) AS m3_{c}" for c in NUMS) + """
      FROM bt CROSS JOIN m WHERE is_train),
k AS (SELECT """ + ", ".join(
    f"coalesce(m2_{c} > 0 AND m3_{c} / m2_{c}^1.5 > 0.75, false) AS k_{c}" for c in NUMS) + """
      FROM c)
SELECT id, is_train, """ + ", ".join(
    f"CASE WHEN k_{c} THEN ln(1 + b.{c}) ELSE b.{c} END AS {c}" for c in NUMS) + """
FROM bt b CROSS JOIN k"""

POLYNOMIAL_FEATURES_SQL = """
SELECT DISTINCT id, antiguedad AS p1, antiguedad * antiguedad AS p2,
       antiguedad * antiguedad * antiguedad AS p3 FROM listings_train"""

CONVERT_CURRENCY_SQL = """
SELECT DISTINCT id, precio, precio / 19.54 AS precio_usd FROM listings_train"""
