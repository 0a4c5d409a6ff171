"""Cleaned feature tables produced by the listing recipes, and the title feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.functions.quantiles import iqr_fences
from tasador.plans import recipes as R
from tasador.plans import text_jobs


def clean_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Standard recipe over training and test listings."""
    return R.clean_standard_frame(R.listing_frame(spark, folder))


def clean_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact recipe over training and test listings."""
    return R.clean_compact_frame(R.listing_frame(spark, folder))


def clean_rebased(spark: SparkSession, folder: str) -> DataFrame:
    """Rebased recipe over training and test listings."""
    return R.clean_rebased_frame(R.listing_frame(spark, folder))


def clean_log_area(spark: SparkSession, folder: str) -> DataFrame:
    """Log-area recipe over training and test listings, training outliers fenced."""
    return R.clean_log_area_frame(R.listing_frame(spark, folder, R.LOG_AREA_COLUMNS)).table


def outliers_global_iqr(spark: SparkSession, folder: str,
                        column: str = "logpreciomt2") -> DataFrame:
    """One interquartile fence on ``column`` of the log-area table before its fence:
    training rows outside it are dropped; nulls and test rows stay."""
    rows = R.clean_log_area_frame(R.listing_frame(spark, folder, R.LOG_AREA_COLUMNS)).unfenced
    fence = iqr_fences(rows.where("is_train"), [], column)
    kept = R.global_fence(rows, column, fence)
    return kept.select("id", "is_train", F.col(column).alias("value"))


def write_stage_tables(spark: SparkSession, folder: str, out: str, n: int = 30,
                       threshold: int = 600) -> dict[str, str]:
    """Write the final pipeline's stage tables under ``out``: the normalized table, the
    title vocabulary, and the normalized table joined with the title features.

    A stage whose folder already holds a completed table (``_SUCCESS``) is read back
    instead of recomputed, so a stopped run resumes from the last stage written.
    """
    paths = {"normalized": f"{out}/normalized", "vocabulary": f"{out}/vocabulary",
             "normalized_text": f"{out}/normalized_text"}

    def done(path: str) -> bool:
        try:
            jvm = spark.sparkContext._jvm
            hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
            fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            return bool(fs.exists(hpath))
        except Exception:
            return False

    if not done(paths["normalized"]):
        clean_log_area(spark, folder).write.mode("overwrite").parquet(paths["normalized"])
    if not done(paths["vocabulary"]):
        text_jobs.title_vocabulary(spark, folder, threshold).write.mode("overwrite").parquet(
            paths["vocabulary"])
    if not done(paths["normalized_text"]):
        norm = spark.read.parquet(paths["normalized"])
        feats = text_jobs.title_feature_table(spark, folder, n, threshold)
        fh = [f"fh{k}" for k in range(1, n + 1)]
        joined = norm.join(feats, "id", "left").fillna(0.0, subset=fh)
        joined.write.mode("overwrite").parquet(paths["normalized_text"])
    return paths


_BOTH_ALL = """bt AS (SELECT DISTINCT *, true AS is_train FROM listings_train
       UNION ALL
       SELECT DISTINCT *, NULL::DOUBLE AS precio, false AS is_train FROM listings_test)"""

# Mode with ties to the smallest value, as an aggregate over (value, count) rows.
_MODE = "arg_min(v, (-c, v))"

CLEAN_STANDARD_SQL = """
WITH """ + _BOTH_ALL + """,
k AS (SELECT * REPLACE (coalesce(metrostotales, metroscubiertos) AS metrostotales,
                        coalesce(metroscubiertos, 0) AS metroscubiertos,
                        coalesce(antiguedad, 0) AS antiguedad)
      FROM bt WHERE NOT is_train OR (tipodepropiedad IS NOT NULL AND ciudad IS NOT NULL
                                     AND provincia IS NOT NULL)),
gm AS (SELECT
  (SELECT """ + _MODE + """ FROM (SELECT tipodepropiedad v, count(*) c FROM k WHERE is_train GROUP BY 1)) AS mt,
  (SELECT """ + _MODE + """ FROM (SELECT ciudad v, count(*) c FROM k WHERE is_train GROUP BY 1)) AS mc,
  (SELECT """ + _MODE + """ FROM (SELECT provincia v, count(*) c FROM k WHERE is_train GROUP BY 1)) AS mp),
f AS (SELECT k.* REPLACE (coalesce(tipodepropiedad, mt) AS tipodepropiedad,
                          coalesce(ciudad, mc) AS ciudad, coalesce(provincia, mp) AS provincia)
      FROM k CROSS JOIN gm),
b1 AS (SELECT tipodepropiedad, ciudad, """ + _MODE + """ AS m FROM (
        SELECT tipodepropiedad, ciudad, banos v, count(*) c FROM f WHERE is_train AND banos IS NOT NULL
        GROUP BY ALL) GROUP BY ALL),
h1 AS (SELECT tipodepropiedad, ciudad, """ + _MODE + """ AS m FROM (
        SELECT tipodepropiedad, ciudad, habitaciones v, count(*) c FROM f
        WHERE is_train AND habitaciones IS NOT NULL GROUP BY ALL) GROUP BY ALL),
g1 AS (SELECT tipodepropiedad, ciudad, """ + _MODE + """ AS m FROM (
        SELECT tipodepropiedad, ciudad, garages v, count(*) c FROM f
        WHERE is_train AND garages IS NOT NULL GROUP BY ALL) GROUP BY ALL),
s1 AS (SELECT f.* REPLACE (coalesce(f.banos, b1.m) AS banos,
                           coalesce(f.habitaciones, h1.m) AS habitaciones,
                           coalesce(f.garages, g1.m, 0) AS garages)
       FROM f LEFT JOIN b1 USING (tipodepropiedad, ciudad)
              LEFT JOIN h1 USING (tipodepropiedad, ciudad)
              LEFT JOIN g1 USING (tipodepropiedad, ciudad)),
b2 AS (SELECT tipodepropiedad, """ + _MODE + """ AS m FROM (
        SELECT tipodepropiedad, banos v, count(*) c FROM s1 WHERE is_train AND banos IS NOT NULL
        GROUP BY ALL) GROUP BY ALL),
h2 AS (SELECT tipodepropiedad, """ + _MODE + """ AS m FROM (
        SELECT tipodepropiedad, habitaciones v, count(*) c FROM s1
        WHERE is_train AND habitaciones IS NOT NULL GROUP BY ALL) GROUP BY ALL),
s2 AS (SELECT s1.* REPLACE (coalesce(s1.banos, b2.m, 0) AS banos,
                            coalesce(s1.habitaciones, h2.m, 0) AS habitaciones)
       FROM s1 LEFT JOIN b2 USING (tipodepropiedad) LEFT JOIN h2 USING (tipodepropiedad)),
s3 AS (SELECT *, precio / metrostotales AS ratio FROM s2),
q AS (SELECT tipodepropiedad, quantile_cont(ratio, 0.25) q1, quantile_cont(ratio, 0.75) q3
      FROM s3 WHERE is_train AND ratio IS NOT NULL AND isfinite(ratio) GROUP BY 1),
kept AS (SELECT s3.* FROM s3 LEFT JOIN q USING (tipodepropiedad)
         WHERE NOT is_train OR (ratio IS NOT NULL AND isfinite(ratio)
               AND ratio >= q1 - 1.5 * (q3 - q1) AND ratio <= q3 + 1.5 * (q3 - q1))),
r AS (SELECT * REPLACE (CASE WHEN metrostotales < metroscubiertos THEN metroscubiertos
                             ELSE metrostotales END AS metrostotales) FROM kept)
SELECT id, tipodepropiedad, ciudad, provincia, trunc(antiguedad)::INT AS antiguedad,
  trunc(habitaciones)::INT AS habitaciones, trunc(garages)::INT AS garages,
  trunc(banos)::INT AS banos, trunc(metroscubiertos)::INT AS metroscubiertos,
  trunc(metrostotales)::INT AS metrostotales, gimnasio, usosmultiples, piscina,
  escuelascercanas, centroscomercialescercanos, precio,
  trunc(garages + piscina + usosmultiples + gimnasio)::INT AS extras,
  day(fecha)::INT AS dia, month(fecha)::INT AS mes, year(fecha)::INT AS anio, is_train
FROM r"""

CLEAN_COMPACT_SQL = CLEAN_STANDARD_SQL.rsplit("SELECT id, tipodepropiedad", 1)[0] + """
SELECT id, tipodepropiedad, ciudad, provincia,
  (CASE WHEN antiguedad <= 20 THEN 1 WHEN antiguedad <= 40 THEN 2
        WHEN antiguedad <= 60 THEN 3 ELSE 4 END)::INT AS antiguedad,
  trunc(habitaciones)::INT AS habitaciones, trunc(banos)::INT AS banos,
  trunc(metroscubiertos)::INT AS metroscubiertos, trunc(metrostotales)::INT AS metrostotales,
  escuelascercanas, centroscomercialescercanos, precio,
  trunc(garages + piscina + usosmultiples + gimnasio)::INT AS extras,
  year(fecha)::INT AS anio, is_train
FROM r"""

CLEAN_REBASED_SQL = """
WITH """ + _BOTH_ALL + """,
sh AS (SELECT tipodepropiedad, count(*) FILTER (WHERE metroscubiertos IS NULL) / count(*) AS s
       FROM bt WHERE is_train AND tipodepropiedad IS NOT NULL GROUP BY 1),
hb AS (SELECT tipodepropiedad, NOT (
         coalesce((SELECT max(c) FROM (SELECT banos, count(*) c FROM bt x WHERE x.is_train
                  AND x.tipodepropiedad = t.tipodepropiedad GROUP BY 1) WHERE banos IS NULL), 0) >
         coalesce((SELECT max(c) FROM (SELECT banos, count(*) c FROM bt x WHERE x.is_train
                  AND x.tipodepropiedad = t.tipodepropiedad GROUP BY 1) WHERE banos IS NOT NULL), 0)
         AND
         coalesce((SELECT max(c) FROM (SELECT habitaciones, count(*) c FROM bt x WHERE x.is_train
                  AND x.tipodepropiedad = t.tipodepropiedad GROUP BY 1) WHERE habitaciones IS NULL), 0) >
         coalesce((SELECT max(c) FROM (SELECT habitaciones, count(*) c FROM bt x WHERE x.is_train
                  AND x.tipodepropiedad = t.tipodepropiedad GROUP BY 1)
                  WHERE habitaciones IS NOT NULL), 0)) AS habitable
       FROM (SELECT DISTINCT tipodepropiedad FROM bt WHERE is_train
             AND tipodepropiedad IS NOT NULL) t),
a AS (SELECT bt.* REPLACE (
        coalesce(antiguedad + 2016 - year(fecha), 0) AS antiguedad,
        CASE WHEN tipodepropiedad IS NULL THEN metroscubiertos
             WHEN coalesce(sh.s >= 0.4, false) THEN coalesce(metroscubiertos, 0)
             ELSE coalesce(metroscubiertos, metrostotales) END AS metroscubiertos,
        CASE WHEN tipodepropiedad IS NULL THEN metrostotales
             WHEN coalesce(sh.s >= 0.4, false) THEN coalesce(metrostotales, 0)
             ELSE coalesce(metrostotales, metroscubiertos) END AS metrostotales,
        coalesce(habitaciones, 0) AS habitaciones, coalesce(garages, 0) AS garages,
        coalesce(banos, 0) AS banos),
        year(fecha)::INT AS anio,
        CASE WHEN tipodepropiedad IS NOT NULL THEN coalesce(hb.habitable, true) END AS habitable
      FROM bt LEFT JOIN sh USING (tipodepropiedad) LEFT JOIN hb USING (tipodepropiedad)),
m AS (SELECT *, metrostotales + metroscubiertos AS metros,
             precio / (metrostotales + metroscubiertos) AS ratio FROM a),
q AS (SELECT tipodepropiedad, quantile_cont(ratio, 0.25) q1, quantile_cont(ratio, 0.75) q3
      FROM m WHERE is_train AND tipodepropiedad IS NOT NULL AND ratio IS NOT NULL
        AND isfinite(ratio) GROUP BY 1)
SELECT id, tipodepropiedad, ciudad, provincia, idzona, antiguedad, habitaciones, garages,
  banos, metroscubiertos, metrostotales, gimnasio, usosmultiples, piscina, escuelascercanas,
  centroscomercialescercanos, anio, habitable, metros, precio, is_train
FROM m LEFT JOIN q USING (tipodepropiedad)
WHERE NOT is_train OR tipodepropiedad IS NULL OR (
  ratio IS NOT NULL AND isfinite(ratio) AND ratio >= q1 - 1.5 * (q3 - q1)
  AND ratio <= q3 + 1.5 * (q3 - q1) AND tipodepropiedad NOT IN ('Garage', 'Hospedaje'))"""

_LOG_AREA_BASE = """
WITH """ + _BOTH_ALL + """,
u AS (SELECT * FROM bt WHERE NOT is_train OR tipodepropiedad IS NOT NULL),
l AS (SELECT u.*, coalesce(tipodepropiedad = 'Terreno', false) AND metroscubiertos IS NULL AS nc,
             coalesce(tipodepropiedad = 'Terreno', false) AND metrostotales IS NULL AS nt FROM u),
r AS (SELECT l.* REPLACE (
        CASE WHEN nc THEN 0 WHEN nt THEN coalesce(banos, 0) ELSE banos END AS banos,
        CASE WHEN nc THEN 0 WHEN nt THEN coalesce(habitaciones, 0) ELSE habitaciones END
          AS habitaciones,
        CASE WHEN nc THEN 0 WHEN nt THEN coalesce(garages, 0) ELSE garages END AS garages,
        CASE WHEN nc THEN 0 WHEN nt THEN coalesce(antiguedad, 0) ELSE antiguedad END
          AS antiguedad,
        CASE WHEN nc THEN 0 ELSE metroscubiertos END AS metroscubiertos,
        CASE WHEN nt THEN coalesce(metrostotales, 0) ELSE metrostotales END AS metrostotales)
      FROM l),
g AS (SELECT r.* REPLACE (coalesce(ln(1 + metroscubiertos), 0) AS metroscubiertos,
                          coalesce(ln(1 + metrostotales), 0) AS metrostotales,
                          coalesce(banos, 0) AS banos, coalesce(habitaciones, 0) AS habitaciones,
                          coalesce(garages, 0) AS garages) FROM r),
""" + ",\n".join(
    f"""c_{c} AS (SELECT v, row_number() OVER (ORDER BY f, v COLLATE "binary") AS code
        FROM (SELECT {c} AS v, min(id) AS f FROM g WHERE {c} IS NOT NULL GROUP BY 1)),
    n_{c} AS (SELECT coalesce(length(bin(max(code))), 0) AS nb FROM c_{c})"""
    for c in ["tipodepropiedad", "provincia", "ciudad"]) + """,
x AS (SELECT g.id, titulo, descripcion, idzona, antiguedad, habitaciones, garages, banos,
        metroscubiertos, metrostotales,
        (epoch_us(fecha) * 1000)::BIGINT AS fecha, gimnasio, usosmultiples, piscina,
        escuelascercanas, centroscomercialescercanos, precio,
""" + ",\n".join(
    f"""        list_transform(range(1, n_{c}.nb + 1),
          lambda i: ((coalesce(c_{c}.code, 0) >> (n_{c}.nb - i)) & 1))::INT[] AS {c}_bits"""
    for c in ["tipodepropiedad", "provincia", "ciudad"]) + """,
        abs(metroscubiertos + metrostotales) AS metros,
        CASE WHEN metroscubiertos + metrostotales <> 0
             THEN precio / (metroscubiertos + metrostotales) END AS preciomt2,
        is_train
      FROM g CROSS JOIN n_tipodepropiedad CROSS JOIN n_provincia CROSS JOIN n_ciudad
      LEFT JOIN c_tipodepropiedad ON g.tipodepropiedad = c_tipodepropiedad.v
      LEFT JOIN c_provincia ON g.provincia = c_provincia.v
      LEFT JOIN c_ciudad ON g.ciudad = c_ciudad.v),
y AS (SELECT *, CASE WHEN preciomt2 > -1 THEN ln(1 + preciomt2) END AS logpreciomt2,
             CASE WHEN precio > -1 THEN ln(1 + precio) END AS logprecio FROM x),
q AS (SELECT quantile_cont(logpreciomt2, 0.25) q1, quantile_cont(logpreciomt2, 0.75) q3
      FROM y WHERE is_train AND logpreciomt2 IS NOT NULL)"""

CLEAN_LOG_AREA_SQL = _LOG_AREA_BASE + """
SELECT y.* FROM y CROSS JOIN q
WHERE NOT is_train OR logpreciomt2 IS NULL
   OR (logpreciomt2 >= q1 - 1.5 * (q3 - q1) AND logpreciomt2 <= q3 + 1.5 * (q3 - q1))"""

OUTLIERS_GLOBAL_IQR_SQL = _LOG_AREA_BASE + """
SELECT id, is_train, logpreciomt2 AS value FROM y CROSS JOIN q
WHERE NOT is_train OR logpreciomt2 IS NULL
   OR (logpreciomt2 >= q1 - 1.5 * (q3 - q1) AND logpreciomt2 <= q3 + 1.5 * (q3 - q1))"""

TITLE_FEATURE_TABLE_SQL = text_jobs.HASH_FEATURES_SQL.rsplit("SELECT g.id", 1)[0] + \
    "SELECT g.id, " + ", ".join(
        f"coalesce(max(s.s) FILTER (WHERE g.k = {k}), 0.0) AS fh{k + 1}" for k in range(30)) + """
FROM g LEFT JOIN s ON s.id = g.id AND s.k = g.k GROUP BY g.id"""
