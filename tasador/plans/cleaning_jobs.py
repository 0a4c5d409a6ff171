"""Cleaning jobs: row filters, null repair and unit-price outlier fences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.functions.hashing import in_hashed_share
from tasador.operators import cleaning as C
from tasador.sources import tables as T

# Land types: listings of these types legitimately have no covered area.
LAND_TYPES = ["Terreno", "Terreno comercial", "Lote"]


def province_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Average asking price per province over cleaned training listings.

    Keeps training listings with a type, city and province, removes per-type outliers
    of price per square metre (1.5-IQR fence, exact quartiles), and averages price by
    province.
    """
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", "ciudad", "provincia",
                                          "metrostotales", "metroscubiertos", "precio"])
    df = C.drop_null_rows(df, ["tipodepropiedad", "ciudad", "provincia"])
    ratio = C.unit_ratio("precio", F.coalesce("metrostotales", "metroscubiertos"))
    kept = C.group_iqr_filter(df, "tipodepropiedad", ratio, value_name="ratio")
    return kept.groupBy("provincia").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.avg("precio").alias("mean_price"))


PROVINCE_MEAN_PRICE_SQL = """
WITH t AS (SELECT DISTINCT * FROM listings_train),
r AS (SELECT tipodepropiedad, provincia, precio,
             precio / coalesce(metrostotales, metroscubiertos) AS ratio
      FROM t WHERE tipodepropiedad IS NOT NULL AND ciudad IS NOT NULL
               AND provincia IS NOT NULL),
f AS (SELECT * FROM r WHERE ratio IS NOT NULL AND isfinite(ratio)),
q AS (SELECT tipodepropiedad, quantile_cont(ratio, 0.25) AS q1,
             quantile_cont(ratio, 0.75) AS q3 FROM f GROUP BY 1)
SELECT provincia, count(*) AS n_rows, avg(precio) AS mean_price
FROM f JOIN q USING (tipodepropiedad)
WHERE ratio >= q1 - 1.5 * (q3 - q1) AND ratio <= q3 + 1.5 * (q3 - q1)
GROUP BY provincia
"""


def outliers_group_iqr(spark: SparkSession, folder: str, approximate: bool = False,
                       accuracy: int = 10000) -> DataFrame:
    """Training listings inside their type's 1.5-IQR fence of price per square metre.

    The area is the total area, or the covered area where the total is missing.
    Rows with a null type are kept; other rows with an undefined ratio are dropped.
    """
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", "metrostotales",
                                          "metroscubiertos", "precio"])
    ratio = C.unit_ratio("precio", F.coalesce("metrostotales", "metroscubiertos"))
    kept = C.group_iqr_filter(df, "tipodepropiedad", ratio, value_name="ratio",
                              approximate=approximate, accuracy=accuracy)
    return kept.select("id", "tipodepropiedad", "ratio")


def outliers_group_iqr_approx(spark: SparkSession, folder: str,
                              accuracy: int = 10000) -> DataFrame:
    """As ``outliers_group_iqr`` with sketch quartiles, for very large types."""
    return outliers_group_iqr(spark, folder, approximate=True, accuracy=accuracy)


OUTLIERS_GROUP_IQR_SQL = """
WITH t AS (SELECT DISTINCT * FROM listings_train),
r AS (SELECT id, tipodepropiedad,
             precio / coalesce(metrostotales, metroscubiertos) AS ratio FROM t),
f AS (SELECT * FROM r WHERE tipodepropiedad IS NOT NULL AND ratio IS NOT NULL
                         AND isfinite(ratio)),
q AS (SELECT tipodepropiedad, quantile_cont(ratio, 0.25) AS q1,
             quantile_cont(ratio, 0.75) AS q3 FROM f GROUP BY 1)
SELECT f.id, f.tipodepropiedad, f.ratio FROM f JOIN q USING (tipodepropiedad)
WHERE ratio >= q1 - 1.5 * (q3 - q1) AND ratio <= q3 + 1.5 * (q3 - q1)
UNION ALL
SELECT id, tipodepropiedad, CASE WHEN isfinite(ratio) THEN ratio END
FROM r WHERE tipodepropiedad IS NULL
"""


def drop_invalid_area(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training listings without the rows that lack a covered area, except
    land, whose covered area is legitimately absent."""
    df = T.train_listings(spark, folder, T.LISTING_COLUMNS)
    return C.drop_invalid_area(df, land_types=LAND_TYPES)


DROP_INVALID_AREA_SQL = """
SELECT DISTINCT * FROM listings_train
WHERE metroscubiertos IS NOT NULL
   OR coalesce(tipodepropiedad IN ('Terreno', 'Terreno comercial', 'Lote'), false)
"""


def sample_rows(spark: SparkSession, folder: str, percent: float = 5,
                seed: int = 0) -> DataFrame:
    """Repeatable sample of training listings chosen by a hash of the id:
    ``h(seed:id) mod 100 < percent``."""
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", "ciudad", "provincia",
                                          "metroscubiertos", "metrostotales", "fecha",
                                          "precio"])
    return df.where(in_hashed_share(F.col("id"), percent, seed, resolution=100))


SAMPLE_ROWS_SQL = """
SELECT DISTINCT id, tipodepropiedad, ciudad, provincia, metroscubiertos, metrostotales,
       fecha, precio
FROM listings_train
WHERE ('0x' || substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100 < 5
"""


def anti_join_ids(spark: SparkSession, folder: str,
                  run_name: str = "boost_rebased_500") -> DataFrame:
    """Training listings whose ids were not scored by prediction run ``run_name``."""
    train = T.train_listings(spark, folder, ["id", "precio"])
    scored = (T.read_table(spark, folder, "submissions")
              .where(F.col("run_name") == run_name).select("id"))
    return train.join(scored, "id", "left_anti")


ANTI_JOIN_IDS_SQL = """
SELECT DISTINCT id, precio FROM listings_train
WHERE id NOT IN (SELECT id FROM submissions WHERE run_name = 'boost_rebased_500')
"""


def fill_group_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Fill bathrooms and rooms from the (type, city) mode, then the type mode, then 0;
    garages from the (type, city) mode, then 0."""
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", "ciudad", "banos",
                                          "habitaciones", "garages"])
    df = fill_count_modes(df)
    return df.select("id", "banos", "habitaciones", "garages")


def fill_count_modes(df: DataFrame, stats_rows=None) -> DataFrame:
    """The group-mode fills of bathrooms, rooms and garages used by the recipes."""
    two = ["tipodepropiedad", "ciudad"]
    for c in ("banos", "habitaciones"):
        df = C.fill_from_group_modes(df, c, [two, ["tipodepropiedad"]], 0.0, stats_rows)
    return C.fill_from_group_modes(df, "garages", [two], 0.0, stats_rows)


FILL_GROUP_MODE_SQL = """
WITH t AS (SELECT DISTINCT id, tipodepropiedad, ciudad, banos, habitaciones, garages
           FROM listings_train),
cb AS (SELECT tipodepropiedad, ciudad, banos AS v, count(*) AS c FROM t
       WHERE banos IS NOT NULL AND tipodepropiedad IS NOT NULL AND ciudad IS NOT NULL
       GROUP BY ALL),
mb AS (SELECT tipodepropiedad, ciudad, arg_min(v, (-c, v)) AS m FROM cb GROUP BY ALL),
ch AS (SELECT tipodepropiedad, ciudad, habitaciones AS v, count(*) AS c FROM t
       WHERE habitaciones IS NOT NULL AND tipodepropiedad IS NOT NULL AND ciudad IS NOT NULL
       GROUP BY ALL),
mh AS (SELECT tipodepropiedad, ciudad, arg_min(v, (-c, v)) AS m FROM ch GROUP BY ALL),
cg AS (SELECT tipodepropiedad, ciudad, garages AS v, count(*) AS c FROM t
       WHERE garages IS NOT NULL AND tipodepropiedad IS NOT NULL AND ciudad IS NOT NULL
       GROUP BY ALL),
mg AS (SELECT tipodepropiedad, ciudad, arg_min(v, (-c, v)) AS m FROM cg GROUP BY ALL),
s1 AS (SELECT t.id, t.tipodepropiedad,
              coalesce(t.banos, mb.m) AS banos, coalesce(t.habitaciones, mh.m) AS habitaciones,
              coalesce(t.garages, mg.m, 0) AS garages
       FROM t LEFT JOIN mb USING (tipodepropiedad, ciudad)
              LEFT JOIN mh USING (tipodepropiedad, ciudad)
              LEFT JOIN mg USING (tipodepropiedad, ciudad)),
tb AS (SELECT tipodepropiedad, arg_min(v, (-c, v)) AS m FROM (
         SELECT tipodepropiedad, banos AS v, count(*) AS c FROM s1
         WHERE banos IS NOT NULL AND tipodepropiedad IS NOT NULL GROUP BY ALL) GROUP BY 1),
th AS (SELECT tipodepropiedad, arg_min(v, (-c, v)) AS m FROM (
         SELECT tipodepropiedad, habitaciones AS v, count(*) AS c FROM s1
         WHERE habitaciones IS NOT NULL AND tipodepropiedad IS NOT NULL GROUP BY ALL)
       GROUP BY 1)
SELECT s1.id, coalesce(s1.banos, tb.m, 0) AS banos,
       coalesce(s1.habitaciones, th.m, 0) AS habitaciones, s1.garages
FROM s1 LEFT JOIN tb USING (tipodepropiedad) LEFT JOIN th USING (tipodepropiedad)
"""


def habitable_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per property type: false only when null is the most frequent value of both
    bathrooms and rooms."""
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", "banos", "habitaciones"])
    return C.habitable_by_group(df)


HABITABLE_FLAG_SQL = """
WITH t AS (SELECT DISTINCT id, tipodepropiedad, banos, habitaciones FROM listings_train
           WHERE tipodepropiedad IS NOT NULL),
b AS (SELECT tipodepropiedad, banos AS v, count(*) AS c FROM t GROUP BY ALL),
h AS (SELECT tipodepropiedad, habitaciones AS v, count(*) AS c FROM t GROUP BY ALL),
bs AS (SELECT tipodepropiedad, coalesce(max(c) FILTER (WHERE v IS NULL), 0) >
              coalesce(max(c) FILTER (WHERE v IS NOT NULL), 0) AS nm FROM b GROUP BY 1),
hs AS (SELECT tipodepropiedad, coalesce(max(c) FILTER (WHERE v IS NULL), 0) >
              coalesce(max(c) FILTER (WHERE v IS NOT NULL), 0) AS nm FROM h GROUP BY 1)
SELECT tipodepropiedad, NOT (bs.nm AND hs.nm) AS habitable
FROM bs JOIN hs USING (tipodepropiedad)
"""


def fill_by_null_share(spark: SparkSession, folder: str, threshold: float = 0.4) -> DataFrame:
    """Per type: zero both missing areas when at least two fifths of the type lack the
    covered area; otherwise fill each area from the other."""
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", "metroscubiertos",
                                          "metrostotales"])
    out = C.fill_by_null_share(df, threshold=threshold, keep_share=True)
    return out.select("id", "tipodepropiedad", "metroscubiertos", "metrostotales",
                      "null_share")


FILL_BY_NULL_SHARE_SQL = """
WITH t AS (SELECT DISTINCT id, tipodepropiedad, metroscubiertos, metrostotales
           FROM listings_train),
s AS (SELECT tipodepropiedad, count(*) FILTER (WHERE metroscubiertos IS NULL) / count(*)
             AS null_share FROM t WHERE tipodepropiedad IS NOT NULL GROUP BY 1)
SELECT id, tipodepropiedad,
  CASE WHEN tipodepropiedad IS NULL THEN metroscubiertos
       WHEN null_share >= 0.4 THEN coalesce(metroscubiertos, 0)
       ELSE coalesce(metroscubiertos, metrostotales) END AS metroscubiertos,
  CASE WHEN tipodepropiedad IS NULL THEN metrostotales
       WHEN null_share >= 0.4 THEN coalesce(metrostotales, 0)
       ELSE coalesce(metrostotales, metroscubiertos) END AS metrostotales,
  null_share
FROM t LEFT JOIN s USING (tipodepropiedad)
"""
