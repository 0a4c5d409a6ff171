"""Numeric feature transforms fitted on training rows and applied to any rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.quantiles import exact_quantiles, qname
from tasador.operators.cleaning import group_mode


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-row table of each column's mean and population deviation (0 -> 1)."""
    aggs = []
    for c in columns:
        aggs.append(F.avg(c).alias(f"_mu_{c}"))
        sd = F.stddev_pop(c)
        aggs.append(F.when((sd == 0) | sd.isNull(), F.lit(1.0)).otherwise(sd).alias(f"_sd_{c}"))
    return df.agg(*aggs)


def apply_standardizer(df: DataFrame, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(x - mean) / deviation`` with fitted statistics; nulls stay null."""
    out = df.crossJoin(F.broadcast(stats))
    out = out.withColumns({c: (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")
                           for c in columns})
    return out.drop(*stats.columns)


def fit_skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Population skewness ``m3 / m2^1.5`` of each column (null when m2 = 0).

    Written from central moments so that a constant column gives null, not NaN.
    """
    base = df.select(*[F.col(c).cast("double") for c in columns])
    means = base.agg(*[F.avg(c).alias(f"_mu_{c}") for c in columns])
    x = base.crossJoin(F.broadcast(means))
    aggs = []
    for c in columns:
        d = F.col(c) - F.col(f"_mu_{c}")
        aggs.append(F.avg(d * d).alias(f"_m2_{c}"))
        aggs.append(F.avg(d * d * d).alias(f"_m3_{c}"))
    m = x.agg(*aggs)
    return m.select(*[
        F.when(F.col(f"_m2_{c}") > 0, F.col(f"_m3_{c}") / F.pow(F.col(f"_m2_{c}"), 1.5))
        .alias(c) for c in columns])


def skewness_table(df: DataFrame, columns: Sequence[str], threshold: float = 0.75) -> DataFrame:
    """Rows ``(column_name, skewness, skewed)``."""
    sk = fit_skewness(df, columns)
    stacked = sk.unpivot([], list(columns), "column_name", "skewness")
    return stacked.select("column_name", "skewness",
                          F.coalesce(F.col("skewness") > threshold, F.lit(False)).alias("skewed"))


def apply_log_skewed(df: DataFrame, skew: DataFrame, columns: Sequence[str],
                     threshold: float = 0.75) -> DataFrame:
    """Replace each column whose fitted skewness exceeds ``threshold`` by ln(1 + x)."""
    flags = skew.select(*[F.coalesce(F.col(c) > threshold, F.lit(False)).alias(f"_sk_{c}")
                          for c in columns])
    out = df.crossJoin(F.broadcast(flags))
    out = out.withColumns({c: F.when(F.col(f"_sk_{c}"), F.log1p(F.col(c))).otherwise(F.col(c))
                           for c in columns})
    return out.drop(*flags.columns)


def fit_fill_values(df: DataFrame, columns: Sequence[str], strategy: str = "mean") -> DataFrame:
    """One-row table of a fill statistic per column over its non-null values.

    ``mean``; ``median`` (exact, mean of the two middle values for an even count); or
    ``most_frequent`` (ties to the smallest value).
    """
    if strategy == "mean":
        return df.agg(*[F.avg(c).alias(c) for c in columns])
    stats = None
    for c in columns:
        if strategy == "median":
            s = exact_quantiles(df, [], c, [0.5]).select(F.col(qname(0.5)).alias(c))
        elif strategy == "most_frequent":
            s = group_mode(df, [], c, c)
        else:
            raise ValueError(f"unknown strategy {strategy}")
        one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
        s = one.join(s.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")
        stats = s if stats is None else stats.crossJoin(s)
    return stats


def apply_fill_values(df: DataFrame, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    renamed = stats.select(*[F.col(c).alias(f"_fill_{c}") for c in columns])
    out = df.crossJoin(F.broadcast(renamed))
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_fill_{c}").cast(
        dict(df.dtypes)[c])) for c in columns})
    return out.drop(*renamed.columns)


def polynomial(df: DataFrame, column: str, degree: int = 3, prefix: str = "p") -> DataFrame:
    """Powers 1..degree of ``column`` as ``p1 .. p<degree>``."""
    x = F.col(column).cast("double")
    powers, term = {}, None
    for k in range(1, degree + 1):
        term = x if term is None else term * x
        powers[f"{prefix}{k}"] = term
    return df.withColumns(powers)
