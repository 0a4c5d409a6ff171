"""Category encoders as fit/transform pairs.

``fit`` learns one lookup table per column (value -> code) with ``groupBy`` on the
fitting rows; ``transform`` joins each lookup to any table.  Lookups have one row per
category, so they stay small and adaptive execution broadcasts them; nothing is
collected to the driver.  A fitted encoder can be saved as Parquet and loaded again to
score new rows with unchanged codes.

Encoders: target (sigmoid-smoothed mean, Micci-Barreca 2001), CatBoost-style
prior-smoothed mean (unordered), count, label (sorted codes), one-hot (array of slots)
and binary (bits of an ordinal code).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.session import checkpointed


def _join_code(df: DataFrame, column: str, lookup: DataFrame, code: str,
               default=None, null_code=None) -> DataFrame:
    """Left-join ``lookup(value, code)`` on ``column``; unseen values take ``default``
    and nulls take ``null_code`` (both may be Columns)."""
    lk = lookup.withColumnRenamed("value", f"_val_{column}").withColumnRenamed("code", code)
    out = df.join(lk, F.col(column) == F.col(f"_val_{column}"), "left").drop(f"_val_{column}")
    expr = F.col(code)
    if default is not None:
        expr = F.coalesce(expr, default if not isinstance(default, (int, float)) else F.lit(default))
    if null_code is not None:
        nc = null_code if not isinstance(null_code, (int, float)) else F.lit(null_code)
        expr = F.when(F.col(column).isNull(), nc).otherwise(expr)
    return out.withColumn(code, expr)


@dataclass
class EncoderModel:
    """Fitted lookups per column plus scalar statistics kept as a one-row table."""

    kind: str
    columns: list[str]
    suffix: str
    lookups: dict[str, DataFrame]
    stats: DataFrame | None = None
    params: dict = field(default_factory=dict)

    def out_name(self, column: str) -> str:
        return f"{column}{self.suffix}" if self.suffix else column

    def save(self, path: str) -> None:
        for c, lk in self.lookups.items():
            lk.write.parquet(f"{path}/{c}")
        if self.stats is not None:
            self.stats.write.parquet(f"{path}/_stats")

    @classmethod
    def load(cls, spark: SparkSession, path: str, kind: str, columns: Sequence[str],
             suffix: str, has_stats: bool = False, **params) -> "EncoderModel":
        lookups = {c: spark.read.parquet(f"{path}/{c}") for c in columns}
        stats = spark.read.parquet(f"{path}/_stats") if has_stats else None
        return cls(kind, list(columns), suffix, lookups, stats, params)

    def transform(self, df: DataFrame, replace: bool = False) -> DataFrame:
        out = df
        if self.stats is not None:
            out = out.crossJoin(F.broadcast(self.stats))
        for c in self.columns:
            tmp = f"_code_{c}"
            out = self._apply(out, c, tmp)
            if replace:
                out = out.withColumn(c, F.col(tmp)).drop(tmp)
            else:
                out = out.withColumnRenamed(tmp, self.out_name(c))
        if self.stats is not None:
            out = out.drop(*self.stats.columns)
        return out

    def _apply(self, df: DataFrame, c: str, code: str) -> DataFrame:
        lk = self.lookups[c]
        if self.kind in ("target", "catboost"):
            return _join_code(df, c, lk, code, default=F.col("_prior"),
                              null_code=F.col("_prior"))
        if self.kind == "count":
            nulls = F.col(f"_nulls_{c}")
            return _join_code(df, c, lk, code, default=0, null_code=nulls)
        if self.kind == "label":
            return _join_code(df, c, lk, code, default=-1, null_code=-1).withColumn(
                code, F.col(code).cast("int"))
        if self.kind == "onehot":
            # Every row gets an array of all slots, so their list fits a broadcast; a shuffle
            # would move the arrays of the columns before.
            slots = F.col(f"_slots_{c}").cast("int")
            x = _join_code(df, c, F.broadcast(lk), "_slot", default=-1, null_code=slots - 1)
            slot = F.col("_slot").cast("int")
            arr = F.when(slot < 0, F.array_repeat(F.lit(0), slots)).otherwise(F.concat(
                F.array_repeat(F.lit(0), slot), F.array(F.lit(1)),
                F.array_repeat(F.lit(0), slots - slot - 1)))
            return x.withColumn(code, arr).drop("_slot")
        if self.kind == "binary":
            x = _join_code(df, c, lk, "_ord", default=0, null_code=0)
            nb = F.col(f"_bits_{c}")
            seq = F.sequence(F.lit(1), nb)
            arr = F.transform(seq, lambda i: F.call_function(
                "shiftright", F.col("_ord"), nb - i).bitwiseAND(1))
            arr = F.when(nb > 0, arr).otherwise(F.array().cast("array<long>"))
            return x.withColumn(code, arr.cast("array<int>")).drop("_ord")
        raise ValueError(self.kind)

    def slot_names(self, column: str) -> DataFrame:
        """One-hot slots of ``column`` in order: the values, then the null slot."""
        lk = self.lookups[column]
        nulls = self.stats.select(F.lit(None).cast("string").alias("value"),
                                  (F.col(f"_slots_{column}") - 1).alias("code"))
        return lk.select("value", "code").unionByName(nulls).orderBy("code")


def fit_target_encoder(df: DataFrame, columns: Sequence[str], label: str,
                       min_samples_leaf: float = 1.0, smoothing: float = 1.0,
                       suffix: str = "_target") -> EncoderModel:
    """Sigmoid-weighted blend of category mean and prior mean.

    ``w = 1 / (1 + exp(-(n - min_samples_leaf) / smoothing))``, code
    ``w * mean + (1 - w) * prior``; categories seen once, nulls and unseen values
    get the prior.
    """
    prior = df.agg(F.avg(label).alias("_prior"))
    lookups = {}
    for c in columns:
        g = (df.where(F.col(c).isNotNull()).groupBy(c)
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(label).alias("_m"))
             .crossJoin(F.broadcast(prior)))
        w = 1.0 / (1.0 + F.exp(-(F.col("_n") - F.lit(min_samples_leaf)) / F.lit(smoothing)))
        code = F.when(F.col("_n") == 1, F.col("_prior")).otherwise(
            w * F.col("_m") + (1 - w) * F.col("_prior"))
        lookups[c] = g.select(F.col(c).alias("value"), code.alias("code"))
    return EncoderModel("target", list(columns), suffix, lookups, prior,
                        {"min_samples_leaf": min_samples_leaf, "smoothing": smoothing})


def fit_catboost_encoder(df: DataFrame, columns: Sequence[str], label: str,
                         a: float = 1.0, suffix: str = "_cb") -> EncoderModel:
    """``(sum + a * prior) / (n + a)`` per category, without ordering."""
    prior = df.agg(F.avg(label).alias("_prior"))
    lookups = {}
    for c in columns:
        g = (df.where(F.col(c).isNotNull()).groupBy(c)
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(label).alias("_s"))
             .crossJoin(F.broadcast(prior)))
        code = (F.col("_s") + F.lit(a) * F.col("_prior")) / (F.col("_n") + F.lit(a))
        lookups[c] = g.select(F.col(c).alias("value"), code.alias("code"))
    return EncoderModel("catboost", list(columns), suffix, lookups, prior, {"a": a})


def fit_count_encoder(df: DataFrame, columns: Sequence[str],
                      suffix: str = "_count") -> EncoderModel:
    """Training row count of each value; null counts as a value; unseen -> 0."""
    lookups = {c: df.where(F.col(c).isNotNull()).groupBy(c)
               .agg(F.count(F.lit(1)).alias("code")).withColumnRenamed(c, "value")
               for c in columns}
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_nulls_{c}") for c in columns])
    return EncoderModel("count", list(columns), suffix, lookups, stats)


def _values(df: DataFrame, columns: Sequence[str], of_value: Column) -> dict[str, DataFrame]:
    """For each column its distinct non-null values with an aggregate, all found in one pass."""
    found = checkpointed(df.groupingSets([[c] for c in columns], *columns).agg(
        of_value, F.grouping_id().alias("_set")))
    own = {c: (1 << len(columns)) - 1 - (1 << (len(columns) - 1 - k)) for k, c in enumerate(columns)}
    return {c: found.where((F.col("_set") == own[c]) & F.col(c).isNotNull())
            .select(F.col(c).alias("value"), *found.columns[len(columns):-1]) for c in columns}


def _ordered_codes(df: DataFrame, column: str, order_by, start: int) -> DataFrame:
    """Distinct non-null values numbered from ``start`` in ``order_by`` order.

    The numbering window runs over the distinct values only (one row per category).
    """
    w = Window.orderBy(*order_by)
    return df.select(F.col("value"), (F.row_number().over(w) - 1 + start).alias("code"))


def fit_label_encoder(df: DataFrame, columns: Sequence[str],
                      suffix: str = "_code") -> EncoderModel:
    """Codes from 0 in code-point order of the training values; null/unseen -> -1."""
    lookups = {c: _ordered_codes(vals, c, [F.col("value")], 0)
               for c, vals in _values(df, columns, F.count(F.lit(1)).alias("_n")).items()}
    return EncoderModel("label", list(columns), suffix, lookups)


def fit_onehot_encoder(df: DataFrame, columns: Sequence[str],
                       suffix: str = "_oh") -> EncoderModel:
    """Slots: sorted training values, then one slot for null; unseen -> all zeros."""
    label = fit_label_encoder(df, columns, suffix)
    stats = None
    for c in columns:
        s = label.lookups[c].agg((F.count(F.lit(1)) + 1).alias(f"_slots_{c}"))
        stats = s if stats is None else stats.crossJoin(s)
    return EncoderModel("onehot", list(columns), suffix, label.lookups, stats)


def fit_binary_encoder(df: DataFrame, columns: Sequence[str], id_col: str = "id",
                       suffix: str = "_bits") -> EncoderModel:
    """Ordinal codes from 1 by each value's smallest id, written as bits, high bit
    first, padded to the bit length of the largest code; null/unseen -> zeros."""
    lookups, stats = {}, None
    for c, values in _values(df, columns, F.min(id_col).alias("_first")).items():
        lookups[c] = _ordered_codes(values, c, [F.col("_first"), F.col("value")], 1)
        s = lookups[c].agg(F.coalesce(F.length(F.bin(F.max("code"))), F.lit(0))
                           .alias(f"_bits_{c}"))
        stats = s if stats is None else stats.crossJoin(s)
    return EncoderModel("binary", list(columns), suffix, lookups, stats)
