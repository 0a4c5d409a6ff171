"""Exact and approximate quantiles per group, and interquartile fences.

``F.percentile`` keeps every distinct value of a group in one task's memory, which fails
when one group holds a large share of the rows.  ``exact_quantiles`` instead

1. counts each (group, value) pair (map-side combine, shuffle on the pair, so a hot
   group spreads over many tasks),
2. sums those counts in fixed bins of values, 256 to a doubling, which gives the ranks that
   each bin of a group holds, and
3. sorts only the bins that hold the wanted ranks ``floor/ceil(p*(n-1))``.

A value's bin depends on the value alone, so the result is the same however often Spark
computes a step and however the rows are dealt.  One plan serves every group size.
``approx_quantiles`` uses Spark's sketch when a bounded rank error is acceptable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def qname(p: float, prefix: str = "q") -> str:
    return f"{prefix}{round(p * 10000):04d}"


def _value_bin(v: Column) -> Column:
    """An integer that never falls as the value grows, 256 steps to a doubling."""
    size = F.floor(F.log2(F.abs(v)) * 256).cast("int") + 400_000  # log2 lies in -1074..1024
    return F.when(v > 0, size).when(v < 0, -size).otherwise(0)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str | Column,
                    probs: Sequence[float], prefix: str = "q",
                    count_col: str = "n", interpolate: bool = True) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys`` (possibly none).

    Without ``interpolate`` a quantile is the smallest value that at least the share ``p`` of
    the values don't exceed.

    Null, NaN and infinite values are ignored.  Output: the keys, one column per
    probability named by ``qname(p, prefix)``, and ``count_col`` (values used).
    Null keys form their own group, as in ``groupBy``.
    """
    keys = list(keys)
    names = [f"_k{i}" for i in range(len(keys))]
    v = F.col(value) if isinstance(value, str) else value
    counts = (df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)],
                        v.cast("double").alias("_v"))
              .where(_finite(F.col("_v"))).groupBy(*names, "_v")
              .agg(F.count(F.lit(1)).alias("_c")).withColumn("_bin", _value_bin(F.col("_v"))))

    group = Window.partitionBy(*(names or [F.lit(0)]))
    before = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (counts.groupBy(*names, "_bin").agg(F.sum("_c").alias("_held"))
            .withColumn("_first", F.coalesce(F.sum("_held").over(before), F.lit(0)))
            .withColumn("_n", F.sum("_held").over(group)))
    places = [F.lit(float(p)) * (F.col("_n") - 1) if interpolate else
              F.greatest(F.ceil(F.round(F.lit(float(p)) * F.col("_n"), 6)) - 1, F.lit(0))
              for p in probs]
    ranks = [r for pos in places for r in (F.floor(pos), F.ceil(pos))]
    wanted = F.lit(False)
    for r in ranks:
        wanted = wanted | ((F.col("_first") <= r) & (r < F.col("_first") + F.col("_held")))
    bins = bins.where(wanted).withColumnsRenamed({n: f"_b{n}" for n in [*names, "_bin"]})

    same = F.col("_bin") == F.col("_b_bin")
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"_b{n}"))
    in_bin = (Window.partitionBy(*names, "_bin").orderBy("_v")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (counts.join(bins, same)
              .withColumn("_end", F.col("_first") + F.sum("_c").over(in_bin)))
    found = [F.max(F.when((F.col("_end") - F.col("_c") <= r) & (r < F.col("_end")), F.col("_v"))
                   ).alias(f"_r{i}") for i, r in enumerate(ranks)]
    grouped = ranked.groupBy(*names).agg(F.first("_n").alias("_n"), *found)
    if not keys:
        grouped = grouped.where(F.col("_n").isNotNull())
    out = [F.col(n).alias(k) for k, n in zip(keys, names)]
    for i, (p, pos) in enumerate(zip(probs, places)):
        lo, hi = F.col(f"_r{2 * i}"), F.col(f"_r{2 * i + 1}")
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(qname(p, prefix)))
    return grouped.select(*out, F.col("_n").cast("long").alias(count_col))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str | Column,
                     probs: Sequence[float], accuracy: int = 10000, prefix: str = "q",
                     count_col: str = "n") -> DataFrame:
    """Sketch-based quantiles per group; rank error at most ``1/accuracy`` of the group
    size, with memory bounded by the accuracy rather than the group.

    The sketch is asked for values at 1,025 even shares.  A result interpolates, at position
    ``p*(n-1)``, between the values at the shares of the two ranks around it.  In a group of
    up to 1,024 values each rank has a share of its own, so the result is exact there; in a
    larger one it is off by a thousandth of the ranks at most.
    """
    keys, steps = list(keys), 1024
    v = F.col(value) if isinstance(value, str) else value
    vals = (df.select(*[F.col(k) for k in keys], v.cast("double").alias("_v"))
            .where(_finite(F.col("_v"))))
    held = vals.groupBy(*keys).agg(
        F.percentile_approx("_v", [k / steps for k in range(steps + 1)], accuracy).alias("_q"),
        F.count(F.lit(1)).alias(count_col))

    def at(rank: Column) -> Column:
        return F.get("_q", F.floor((rank + 1) * steps / F.col(count_col)).cast("int"))

    out = []
    for p in probs:
        pos = F.lit(float(p)) * (F.col(count_col) - 1)
        lo, hi = at(F.floor(pos)), at(F.ceil(pos))
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(qname(p, prefix)))
    return held.select(*keys, *out, count_col)


def iqr_fences(df: DataFrame, keys: Sequence[str], value: str | Column,
               whisker: float = 1.5, approximate: bool = False,
               accuracy: int = 10000) -> DataFrame:
    """Per group: ``q1``, ``q3``, ``lower = q1 - w*iqr``, ``upper = q3 + w*iqr``, ``n``."""
    fn = approx_quantiles if approximate else exact_quantiles
    kw = {"accuracy": accuracy} if approximate else {}
    q = fn(df, keys, value, [0.25, 0.75], **kw)
    iqr = F.col("q7500") - F.col("q2500")
    return q.select(*keys, F.col("q2500").alias("q1"), F.col("q7500").alias("q3"),
                    (F.col("q2500") - F.lit(whisker) * iqr).alias("lower"),
                    (F.col("q7500") + F.lit(whisker) * iqr).alias("upper"), "n")


def exact_median(df: DataFrame, keys: Sequence[str], value: str | Column,
                 name: str = "median", count_col: str = "n") -> DataFrame:
    q = exact_quantiles(df, keys, value, [0.5], count_col=count_col)
    return q.withColumnRenamed(qname(0.5), name)
