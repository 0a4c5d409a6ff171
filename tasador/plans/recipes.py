"""Cleaning recipes for listings, as fit/transform pairs.

``fit`` learns every statistic (modes, null shares, fences, codes) from training rows
and returns a model holding them as small lookup tables; ``transform`` applies the
model to any rows, training or new.  Row drops that only make sense for labelled rows
(outlier fences, excluded types) apply to rows whose ``is_train`` is true.

Recipes:

* standard - group-mode fills, per-type unit-price fence, area repair, extras, date parts
* compact  - standard with the amenity parts folded into ``extras``, age banded, year only
* rebased  - age as of 2016, per-type area repair by null share, habitable flag,
             total metres, fence on price per metre, excluded types
* log_area - land repairs, log areas, binary-coded categories, log unit price and a
             single fence on it, over training and test rows together
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.functions.dates import age_band, epoch_nanos, rebase_age
from tasador.functions.quantiles import iqr_fences
from tasador.operators import cleaning as C
from tasador.operators.encoders import EncoderModel, fit_binary_encoder
from tasador.session import checkpointed
from tasador.sources import tables as T

CATS = T.CATEGORY_COLUMNS
FLAGS = T.FLAG_COLUMNS
# Types removed from training rows by the rebased recipe.
EXCLUDED_TYPES = ["Garage", "Hospedaje"]
TWO_LEVEL = ["tipodepropiedad", "ciudad"]


def _apply_modes(df: DataFrame, column: str, keys, modes: DataFrame) -> DataFrame:
    m = f"_m_{column}"
    ok = None
    for k in keys:
        ok = F.col(k).isNotNull() if ok is None else ok & F.col(k).isNotNull()
    out = df.join(modes.withColumnRenamed(f"{column}_mode", m), list(keys), "left")
    return out.withColumn(column, F.when(ok, F.coalesce(F.col(column), F.col(m)))
                          .otherwise(F.col(column))).drop(m)


def _stage_areas_and_age(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "metrostotales": F.coalesce("metrostotales", "metroscubiertos"),
        "metroscubiertos": F.coalesce(F.col("metroscubiertos"), F.lit(0.0)),
        "antiguedad": F.coalesce(F.col("antiguedad"), F.lit(0.0)),
    })


@dataclass
class StandardCleanerModel:
    """Fitted state of the standard recipe."""

    category_modes: DataFrame          # one row: training mode of type, city, province
    level_modes: dict                  # (column, level) -> mode table
    fences: DataFrame                  # per type: q1, q3, lower, upper, n

    def fill(self, df: DataFrame) -> DataFrame:
        x = _stage_areas_and_age(df).crossJoin(F.broadcast(self.category_modes))
        x = x.withColumns({c: F.coalesce(F.col(c), F.col(f"_gm_{c}")) for c in CATS})
        x = x.drop(*[f"_gm_{c}" for c in CATS])
        for c in ("banos", "habitaciones"):
            x = _apply_modes(x, c, TWO_LEVEL, self.level_modes[(c, 0)])
            x = _apply_modes(x, c, ["tipodepropiedad"], self.level_modes[(c, 1)])
            x = x.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
        x = _apply_modes(x, "garages", TWO_LEVEL, self.level_modes[("garages", 0)])
        return x.withColumn("garages", F.coalesce(F.col("garages"), F.lit(0.0)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Clean rows; training rows (``is_train``) also lose nulls in type, city or
        province and per-type unit-price outliers."""
        tr = F.col("is_train")
        x = C.drop_null_rows(df, CATS, only=tr)
        x = self.fill(x)
        x = C.group_iqr_filter(x, "tipodepropiedad",
                               C.unit_ratio("precio", "metrostotales"), only=tr,
                               fences=self.fences, value_name="_ratio").drop("_ratio")
        x = C.repair_total_area(x)
        x = x.withColumn("extras", F.col("garages") + F.col("piscina")
                         + F.col("usosmultiples") + F.col("gimnasio"))
        ints = ["antiguedad", "habitaciones", "garages", "banos", "metroscubiertos",
                "metrostotales", "extras"] + FLAGS
        x = x.withColumns({c: F.col(c).cast("int") for c in ints})
        x = x.withColumns({"dia": F.dayofmonth("fecha"), "mes": F.month("fecha"),
                           "anio": F.year("fecha")})
        return x.select("id", *CATS, "antiguedad", "habitaciones", "garages", "banos",
                        "metroscubiertos", "metrostotales", *FLAGS, "precio", "extras",
                        "dia", "mes", "anio", "is_train")

    def compact(self, df: DataFrame) -> DataFrame:
        """As ``transform``, with the amenity parts folded into ``extras``, the age in bands and
        only the year of the date."""
        tr = F.col("is_train")
        x = self.fill(C.drop_null_rows(df, CATS, only=tr))
        x = C.group_iqr_filter(x, "tipodepropiedad", C.unit_ratio("precio", "metrostotales"),
                               only=tr, fences=self.fences, value_name="_ratio").drop("_ratio")
        x = C.repair_total_area(x)
        x = x.withColumn("extras", (F.col("garages") + F.col("piscina") + F.col("usosmultiples")
                                    + F.col("gimnasio")).cast("int"))
        x = x.withColumn("antiguedad", age_band(F.col("antiguedad")))
        x = x.withColumns({c: F.col(c).cast("int") for c in
                           ["habitaciones", "banos", "metroscubiertos", "metrostotales",
                            "escuelascercanas", "centroscomercialescercanos"]})
        return x.select("id", *CATS, "antiguedad", "habitaciones", "banos", "metroscubiertos",
                        "metrostotales", "escuelascercanas", "centroscomercialescercanos",
                        "precio", "extras", F.year("fecha").alias("anio"), "is_train")

    def save(self, path: str) -> None:
        self.category_modes.write.parquet(f"{path}/category_modes")
        for (c, lvl), t in self.level_modes.items():
            t.write.parquet(f"{path}/modes_{c}_{lvl}")
        self.fences.write.parquet(f"{path}/fences")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StandardCleanerModel":
        lm = {(c, lvl): spark.read.parquet(f"{path}/modes_{c}_{lvl}")
              for c, lvl in [("banos", 0), ("banos", 1), ("habitaciones", 0),
                             ("habitaciones", 1), ("garages", 0)]}
        return cls(spark.read.parquet(f"{path}/category_modes"), lm,
                   spark.read.parquet(f"{path}/fences"))


COUNTED = ["tipodepropiedad", "ciudad", "provincia", "banos", "habitaciones", "garages"]


def _value_counts(rows: DataFrame) -> dict[str, DataFrame]:
    """Rows per value of each category, and per type, city and value of each count column, all
    from one pass over ``rows``."""
    sets = {c: [c] for c in CATS} | {c: [*TWO_LEVEL, c] for c in COUNTED if c not in CATS}
    counts = checkpointed(rows.groupingSets(list(sets.values()), *COUNTED).agg(
        F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_set")))
    return {name: counts.where(F.col("_set") == sum(
        1 << (len(COUNTED) - 1 - k) for k, c in enumerate(COUNTED) if c not in keys)
    ).select(*keys, "_n") for name, keys in sets.items()}


def _most_frequent(counts: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The most frequent non-null value by ``keys``, ties to the smallest."""
    sums = counts.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum("_n").alias("_n"))
    return sums.groupBy(*keys).agg(
        F.min_by(value, F.struct(-F.col("_n"), F.col(value))).alias(name))


def _fences(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Fences of ``value`` by ``keys``.  Finding quantiles reads its input several times, so the
    two columns are written first."""
    return iqr_fences(checkpointed(rows.select(*keys, value)), keys, value)


def fit_standard(train: DataFrame) -> StandardCleanerModel:
    """Learn the standard recipe's modes and fences from training rows, read twice."""
    x = C.drop_null_rows(train, CATS)
    x = _stage_areas_and_age(x)
    counts = _value_counts(x)
    gm = None
    for c in CATS:
        m = _most_frequent(counts[c], [], c, f"_gm_{c}")
        gm = m if gm is None else gm.crossJoin(m)
    level = {(c, 0): _most_frequent(counts[c], TWO_LEVEL, c, f"{c}_mode")
             for c in ("banos", "habitaciones", "garages")}
    for c in ("banos", "habitaciones"):
        filled = _apply_modes(counts[c], c, TWO_LEVEL, level[(c, 0)])
        level[(c, 1)] = _most_frequent(filled, ["tipodepropiedad"], c, f"{c}_mode")
    model = StandardCleanerModel(gm, level, None)
    ratio = model.fill(x).withColumn("_ratio", C.unit_ratio("precio", "metrostotales"))
    model.fences = _fences(ratio.where(F.col("tipodepropiedad").isNotNull()),
                           ["tipodepropiedad"], "_ratio")
    return model


def clean_standard_frame(both: DataFrame) -> DataFrame:
    """Standard recipe over stacked training and test rows (``is_train``)."""
    return fit_standard(both.where("is_train")).transform(both)


def clean_compact_frame(both: DataFrame) -> DataFrame:
    """Compact recipe: standard, then amenity parts dropped, age banded, year only."""
    return fit_standard(both.where("is_train")).compact(both)


@dataclass
class RebasedCleanerModel:
    """Fitted state of the rebased recipe: null shares, habitable flags, fences."""

    shares: DataFrame
    habitable: DataFrame
    fences: DataFrame | None = None
    drop_types: tuple = tuple(EXCLUDED_TYPES)
    age_fill: DataFrame | None = None   # one row ``_age_fill``; None means 0

    def prepare(self, df: DataFrame) -> DataFrame:
        x = df.withColumn("anio", F.year("fecha"))
        age = rebase_age(F.col("antiguedad"), F.col("fecha"))
        if self.age_fill is None:
            x = x.withColumn("antiguedad", F.coalesce(age, F.lit(0.0)))
        else:
            x = (x.crossJoin(F.broadcast(self.age_fill))
                 .withColumn("antiguedad", F.coalesce(age, F.col("_age_fill"))).drop("_age_fill"))
        x = x.join(self.shares, "tipodepropiedad", "left")
        zero = F.coalesce(F.col("null_share") >= F.lit(0.4), F.lit(False))
        has = F.col("tipodepropiedad").isNotNull()
        cov, tot = F.col("metroscubiertos"), F.col("metrostotales")
        x = x.withColumns({
            "metroscubiertos": F.when(~has, cov).when(zero, F.coalesce(cov, F.lit(0.0)))
            .otherwise(F.coalesce(cov, tot)),
            "metrostotales": F.when(~has, tot).when(zero, F.coalesce(tot, F.lit(0.0)))
            .otherwise(F.coalesce(tot, cov)),
        }).drop("null_share")
        x = x.join(self.habitable, "tipodepropiedad", "left").withColumn(
            "habitable", F.when(has, F.coalesce(F.col("habitable"), F.lit(True))))
        x = x.withColumn("metros", F.col("metrostotales") + F.col("metroscubiertos"))
        return C.fill_constants(x, {"habitaciones": 0.0, "garages": 0.0, "banos": 0.0})

    def transform(self, df: DataFrame) -> DataFrame:
        tr = F.col("is_train")
        x = self.prepare(df)
        x = C.group_iqr_filter(x, "tipodepropiedad", C.unit_ratio("precio", "metros"),
                               only=tr, fences=self.fences, value_name="_ratio").drop("_ratio")
        x = C.exclude_categories(x, "tipodepropiedad", list(self.drop_types), only=tr)
        return x.select("id", *CATS, "idzona", "antiguedad", "habitaciones", "garages",
                        "banos", "metroscubiertos", "metrostotales", *FLAGS, "anio",
                        "habitable", "metros", "precio", "is_train")

    def save(self, path: str) -> None:
        self.shares.write.parquet(f"{path}/shares")
        self.habitable.write.parquet(f"{path}/habitable")
        self.fences.write.parquet(f"{path}/fences")
        ages = self.age_fill or self.shares.sparkSession.createDataFrame([], "_age_fill double")
        ages.write.parquet(f"{path}/age_fill")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RebasedCleanerModel":
        shares, habitable, fences, age = (spark.read.parquet(f"{path}/{name}") for name in (
            "shares", "habitable", "fences", "age_fill"))
        return cls(shares, habitable, fences, age_fill=None if age.isEmpty() else age)


def fit_rebased(train: DataFrame, age_from_mode: bool = False) -> RebasedCleanerModel:
    """Learn the rebased recipe's null shares, habitable flags and fences.

    With ``age_from_mode`` a missing rebased age takes the training mode of the rebased
    age (ties to the smallest) instead of 0.
    """
    kinds = checkpointed(train.where(F.col("tipodepropiedad").isNotNull())
                         .groupBy("tipodepropiedad", "banos", "habitaciones")
                         .agg(F.count(F.lit(1)).alias("_n"),
                              F.count_if(F.col("metroscubiertos").isNull()).alias("_nulls")))
    shares = kinds.groupBy("tipodepropiedad").agg(
        (F.sum("_nulls") / F.sum("_n")).alias("null_share"))
    habitable = C.habitable_by_group(kinds, weight=F.col("_n"))
    fill = None
    if age_from_mode:
        ages = train.select(rebase_age(F.col("antiguedad"), F.col("fecha")).alias("_a"))
        mode = C.group_mode(ages, [], "_a", "_age_fill")
        one = train.sparkSession.range(1).select(F.lit(1).alias("_k"))
        fill = one.join(mode.withColumn("_k", F.lit(1)), "_k", "left").select(
            F.coalesce(F.col("_age_fill"), F.lit(0.0)).alias("_age_fill"))
    model = RebasedCleanerModel(shares, habitable, age_fill=fill)
    prepared = model.prepare(train).withColumn("_ratio", C.unit_ratio("precio", "metros"))
    model.fences = _fences(prepared.where(F.col("tipodepropiedad").isNotNull()),
                           ["tipodepropiedad"], "_ratio")
    return model


def clean_rebased_frame(both: DataFrame) -> DataFrame:
    """Rebased recipe over stacked training and test rows."""
    return fit_rebased(both.where("is_train")).transform(both)


@dataclass
class LogAreaResult:
    """The log-area recipe's output table and fitted state."""

    table: DataFrame          # cleaned rows, fenced
    unfenced: DataFrame       # cleaned rows before the fence
    codes: EncoderModel       # category code lookups
    fence: DataFrame          # one row: q1, q3, lower, upper, n


def clean_log_area_frame(both: DataFrame) -> LogAreaResult:
    """Final-stage recipe over the union of training rows with a type and all test rows.

    Land repairs, ln(1 + area) with null -> 0, zero-filled counts, binary-coded
    categories fitted on the union (no label involved), ``metros`` as the absolute sum
    of the two log areas, log unit price, and a fence on it from training rows.
    """
    tr = F.col("is_train")
    x = both.where(~tr | F.col("tipodepropiedad").isNotNull())
    x = x.withColumn("fecha", epoch_nanos(F.col("fecha")))
    land = F.coalesce(F.col("tipodepropiedad") == "Terreno", F.lit(False))
    no_cov = land & F.col("metroscubiertos").isNull()
    no_tot = land & F.col("metrostotales").isNull()
    zero = F.lit(0.0)
    x = x.withColumns({
        "banos": F.when(no_cov, zero).when(no_tot, F.coalesce("banos", zero)).otherwise(F.col("banos")),
        "habitaciones": F.when(no_cov, zero).when(no_tot, F.coalesce("habitaciones", zero))
        .otherwise(F.col("habitaciones")),
        "garages": F.when(no_cov, zero).when(no_tot, F.coalesce("garages", zero))
        .otherwise(F.col("garages")),
        "antiguedad": F.when(no_cov, zero).when(no_tot, F.coalesce("antiguedad", zero))
        .otherwise(F.col("antiguedad")),
        "metroscubiertos": F.when(no_cov, zero).otherwise(F.col("metroscubiertos")),
        "metrostotales": F.when(no_tot, F.coalesce("metrostotales", zero))
        .otherwise(F.col("metrostotales")),
    })
    x = x.withColumns({
        "metroscubiertos": F.coalesce(F.log1p("metroscubiertos"), zero),
        "metrostotales": F.coalesce(F.log1p("metrostotales"), zero),
    })
    x = C.fill_constants(x, {"banos": 0.0, "habitaciones": 0.0, "garages": 0.0})
    area_sum = F.col("metroscubiertos") + F.col("metrostotales")
    x = x.withColumns({
        "metros": F.abs(area_sum),
        "preciomt2": F.when(area_sum != 0, F.col("precio") / area_sum),
    })
    x = x.withColumns({"logpreciomt2": F.log1p("preciomt2"), "logprecio": F.log1p("precio")})
    cols = ["id", "titulo", "descripcion", "idzona", "antiguedad", "habitaciones", "garages",
            "banos", "metroscubiertos", "metrostotales", "fecha", *FLAGS, "precio",
            "tipodepropiedad_bits", "provincia_bits", "ciudad_bits", "metros", "preciomt2",
            "logpreciomt2", "logprecio", "is_train"]
    codes = fit_binary_encoder(x, ["tipodepropiedad", "provincia", "ciudad"])
    unfenced = codes.transform(x).select(*cols)
    fence = _fences(x.where(tr), [], "logpreciomt2")
    table = global_fence(unfenced, "logpreciomt2", fence)
    return LogAreaResult(table, unfenced, codes, fence)


def global_fence(df: DataFrame, column: str, fence: DataFrame) -> DataFrame:
    """Drop training rows whose ``column`` lies outside the fence; nulls and test rows
    stay."""
    f = fence.select(F.col("lower").alias("_lo"), F.col("upper").alias("_hi"))
    x = df.crossJoin(F.broadcast(f))
    out = (F.col(column) < F.col("_lo")) | (F.col(column) > F.col("_hi"))
    drop = F.col("is_train") & F.coalesce(out, F.lit(False))
    return x.where(~drop).drop("_lo", "_hi")


# Columns each recipe reads: free text and coordinates are read only where kept.
NUMERIC_RECIPE_COLUMNS = [c for c in T.LISTING_COLUMNS
                          if c not in ("titulo", "descripcion", "direccion", "lat", "lng")]
LOG_AREA_COLUMNS = [c for c in T.LISTING_COLUMNS if c not in ("direccion", "lat", "lng")]


def listing_frame(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Distinct training and test listings with ``is_train``.

    Deduplication groups on the projected columns, so projecting first keeps long free
    text out of the shuffle when a recipe does not use it.
    """
    return T.both_listings(spark, folder, list(columns or NUMERIC_RECIPE_COLUMNS))
