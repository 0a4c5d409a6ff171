"""Profiling jobs over the listing tables: nulls, categories, distributions,
correlations and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.functions.quantiles import exact_median
from tasador.operators import cleaning as C
from tasador.operators import features as Fe
from tasador.operators import profiling as P
from tasador.sources import tables as T

NUMS = T.PROFILE_COLUMNS


def null_profile(spark: SparkSession, folder: str, table: str = "listings_train",
                 threshold: int = 0) -> DataFrame:
    """Per column of a listing table: total, null count and null percent."""
    return P.null_profile(T.listings(spark, folder, table), threshold)


def columns_with_nulls(spark: SparkSession, folder: str,
                       table: str = "listings_train") -> DataFrame:
    """Names of the columns of a listing table that hold nulls."""
    return null_profile(spark, folder, table).select("column_name")


def nulls_by_group(spark: SparkSession, folder: str, column: str = "metroscubiertos",
                   threshold: int = 0) -> DataFrame:
    """Per property type: rows missing ``column`` (when above ``threshold``) and rows."""
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", column])
    g = (df.where(F.col("tipodepropiedad").isNotNull()).groupBy("tipodepropiedad")
         .agg(F.count_if(F.col(column).isNull()).alias("n_null"),
              F.count(F.lit(1)).alias("n_rows")))
    return g.where(F.col("n_null") > threshold)


def area_consistency_counts(spark: SparkSession, folder: str,
                            property_type: str | None = None) -> DataFrame:
    """Counts of listings whose total area equals, exceeds or is below the covered
    area, or lacks either."""
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", "metroscubiertos",
                                          "metrostotales"])
    if property_type is not None:
        df = df.where(F.col("tipodepropiedad") == property_type)
    t, c = F.col("metrostotales"), F.col("metroscubiertos")
    return df.agg(F.count_if(t == c).alias("n_equal"),
                  F.count_if(t > c).alias("n_total_greater"),
                  F.count_if(t < c).alias("n_total_smaller"),
                  F.count_if(t.isNull()).alias("n_total_null"),
                  F.count_if(c.isNull()).alias("n_covered_null"),
                  F.count(F.lit(1)).alias("n_rows"))


def value_counts(spark: SparkSession, folder: str, table: str = "listings_train",
                 column: str = "tipodepropiedad") -> DataFrame:
    """Frequency of each non-null value of a column; the values are the categories."""
    df = T.listings(spark, folder, table, ["id", column])
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).select(F.col(column).cast("string")
                                                       .alias("value"), "n"))


def zones_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct zones and rows per city."""
    df = T.train_listings(spark, folder, ["id", "ciudad", "idzona"])
    return (df.where(F.col("ciudad").isNotNull()).groupBy("ciudad")
            .agg(F.count_distinct("idzona").alias("n_zones"), F.count(F.lit(1)).alias("n_rows")))


def distinct_places(spark: SparkSession, folder: str) -> DataFrame:
    """One row: distinct cities and provinces of the training listings."""
    df = T.train_listings(spark, folder, ["id", "ciudad", "provincia"])
    return df.agg(F.count_distinct("ciudad").alias("n_cities"),
                  F.count_distinct("provincia").alias("n_provinces"))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column."""
    return P.describe(T.train_listings(spark, folder, ["id"] + NUMS), NUMS)


def table_shape(spark: SparkSession, folder: str, table: str = "listings_train") -> DataFrame:
    """Row and column count of a listing table (distinct rows)."""
    return P.shape(T.listings(spark, folder, table))


def tail_report(spark: SparkSession, folder: str) -> DataFrame:
    """1st and 99th percentiles, extremes, ratios and counts beyond, for price and areas."""
    cols = ["precio", "metroscubiertos", "metrostotales"]
    return P.tail_report(T.train_listings(spark, folder, ["id"] + cols), cols)


def top_cities(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most training listings (ties by name)."""
    df = T.train_listings(spark, folder, ["id", "ciudad"])
    return (df.where(F.col("ciudad").isNotNull()).groupBy("ciudad")
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "ciudad").limit(k))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of numeric columns."""
    return P.correlation_matrix(T.train_listings(spark, folder, ["id"] + NUMS), NUMS)


def target_correlation(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Columns whose absolute correlation with price is at least ``threshold``."""
    df = T.train_listings(spark, folder, ["id"] + NUMS)
    aggs = []
    for c in NUMS:
        r, _ = P.pair_correlation(F.col(c).cast("double"), F.col("precio"))
        if c == "precio":
            r = F.when(r.isNotNull(), F.lit(1.0))
        aggs.append(F.abs(r).alias(c))
    stacked = df.agg(*aggs).unpivot([], NUMS, "column_name", "abs_r")
    return (stacked.where(F.col("abs_r") >= threshold)
            .orderBy(F.desc("abs_r"), "column_name"))


def correlation_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per property type: correlation of price with covered and with total area."""
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", "precio",
                                          "metroscubiertos", "metrostotales"])
    rc, _ = P.pair_correlation(F.col("precio"), F.col("metroscubiertos"))
    rt, _ = P.pair_correlation(F.col("precio"), F.col("metrostotales"))
    return (df.where(F.col("tipodepropiedad").isNotNull()).groupBy("tipodepropiedad")
            .agg(rc.alias("r_covered"), rt.alias("r_total"), F.count(F.lit(1)).alias("n_rows")))


def skewness_profile(spark: SparkSession, folder: str, threshold: float = 0.75) -> DataFrame:
    """Population skewness of each numeric column, marked skewed above ``threshold``."""
    return Fe.skewness_table(T.train_listings(spark, folder, ["id"] + NUMS), NUMS, threshold)


def price_histogram(spark: SparkSession, folder: str, column: str = "precio",
                    bins: int = 30, log: bool = False) -> DataFrame:
    """Equal-width histogram of a column (or of ln(1 + x))."""
    df = T.train_listings(spark, folder, ["id", column])
    x = F.col(column).cast("double")
    if log:
        x = F.when(x > -1, F.log1p(x))
    return P.histogram(df, x, bins)


def box_statistics(spark: SparkSession, folder: str, value: str = "precio",
                   group: str = "tipodepropiedad") -> DataFrame:
    """Box-plot numbers of ``value`` per property type, or per year with ``group='year'``."""
    df = T.train_listings(spark, folder, ["id", value, "tipodepropiedad", "fecha"])
    g = (F.year("fecha").cast("string") if group == "year" else F.col(group).cast("string"))
    return P.box_statistics(df, g, F.col(value))


def trend_line(spark: SparkSession, folder: str, x: str = "metroscubiertos",
               y: str = "precio") -> DataFrame:
    """Least-squares line of ``y`` on ``x`` overall and per property type."""
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", x, y])
    overall = P.least_squares_line(df, x, y).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("grp"),
        "slope", "intercept", "n")
    per = P.least_squares_line(df.where(F.col("tipodepropiedad").isNotNull()), x, y,
                               ["tipodepropiedad"]).select(
        F.lit("type").alias("scope"), F.col("tipodepropiedad").alias("grp"),
        "slope", "intercept", "n")
    return overall.unionByName(per)


def median_unit_price_by_age(spark: SparkSession, folder: str,
                             property_type: str | None = None) -> DataFrame:
    """Median price per square metre of total area at each age."""
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", "antiguedad", "precio",
                                          "metrostotales"])
    if property_type is not None:
        df = df.where(F.col("tipodepropiedad") == property_type)
    df = df.where(F.col("antiguedad").isNotNull()).withColumn(
        "unit", C.unit_ratio("precio", "metrostotales"))
    return exact_median(df, ["antiguedad"], "unit", "median_unit").select(
        "antiguedad", "median_unit", "n")


_T = "(SELECT DISTINCT * FROM listings_train)"

NULL_PROFILE_SQL = f"""
WITH t AS {_T},
u AS (UNPIVOT (SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
                                  for c in T.LISTING_COLUMNS)} FROM t)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, (SELECT count(*) FROM t) AS total, null_count,
       round(100.0 * null_count / (SELECT count(*) FROM t), 2) AS percent
FROM u WHERE null_count > 0"""

NULLS_BY_GROUP_SQL = f"""
SELECT tipodepropiedad, count(*) FILTER (WHERE metroscubiertos IS NULL) AS n_null,
       count(*) AS n_rows
FROM {_T} WHERE tipodepropiedad IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE metroscubiertos IS NULL) > 0"""

AREA_CONSISTENCY_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE metrostotales = metroscubiertos) AS n_equal,
       count(*) FILTER (WHERE metrostotales > metroscubiertos) AS n_total_greater,
       count(*) FILTER (WHERE metrostotales < metroscubiertos) AS n_total_smaller,
       count(*) FILTER (WHERE metrostotales IS NULL) AS n_total_null,
       count(*) FILTER (WHERE metroscubiertos IS NULL) AS n_covered_null,
       count(*) AS n_rows FROM {_T}"""

VALUE_COUNTS_SQL = f"""
SELECT tipodepropiedad AS value, count(*) AS n FROM {_T}
WHERE tipodepropiedad IS NOT NULL GROUP BY 1"""

ZONES_PER_CITY_SQL = f"""
SELECT ciudad, count(DISTINCT idzona) AS n_zones, count(*) AS n_rows FROM {_T}
WHERE ciudad IS NOT NULL GROUP BY 1"""

_NUM_LONG = f"""(UNPIVOT (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMS)}
      FROM {_T}) ON COLUMNS(*) INTO NAME column_name VALUE value)"""

DESCRIBE_NUMERIC_SQL = f"""
WITH l AS {_NUM_LONG}
SELECT column_name, count(value) AS n, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM l GROUP BY 1"""

TAIL_REPORT_SQL = f"""
WITH l AS (UNPIVOT (SELECT precio, metroscubiertos, metrostotales FROM {_T})
           ON COLUMNS(*) INTO NAME column_name VALUE value),
q AS (SELECT column_name, quantile_cont(value, 0.01) AS p01,
             quantile_cont(value, 0.99) AS p99, min(value) AS min, max(value) AS max
      FROM l GROUP BY 1)
SELECT q.column_name, p01, p99, min, max,
  CASE WHEN p99 <> 0 THEN max / p99 END AS max_over_p99,
  CASE WHEN min <> 0 THEN p01 / min END AS p01_over_min,
  count(*) FILTER (WHERE value < p01) AS n_below, count(*) FILTER (WHERE value > p99) AS n_above
FROM l JOIN q USING (column_name) GROUP BY ALL"""

TOP_CITIES_SQL = f"""
SELECT ciudad, count(*) AS n FROM {_T} WHERE ciudad IS NOT NULL GROUP BY 1
ORDER BY n DESC, ciudad COLLATE "binary" LIMIT 10"""

CORRELATION_MATRIX_SQL = f"""
WITH t AS {_T},
p AS (SELECT a.column_name AS col_a, b.column_name AS col_b
      FROM (SELECT unnest({list(NUMS)}) AS column_name) a,
           (SELECT unnest({list(NUMS)}) AS column_name) b)
SELECT col_a, col_b, CASE WHEN col_a = col_b AND r IS NOT NULL THEN 1.0 ELSE r END AS r, n
FROM (
""" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
        AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0
        AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
       THEN corr({a}, {b}) END AS r,
  count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n FROM t"""
    for a in NUMS for b in NUMS) + ")"

SKEWNESS_PROFILE_SQL = f"""
WITH l AS {_NUM_LONG},
m AS (SELECT column_name, avg(value) AS mu FROM l GROUP BY 1),
c AS (SELECT column_name, avg((value - mu)^2) AS m2, avg((value - mu)^3) AS m3
      FROM l JOIN m USING (column_name) GROUP BY 1)
SELECT column_name, CASE WHEN m2 > 0 THEN m3 / m2^1.5 END AS skewness,
       coalesce(m2 > 0 AND m3 / m2^1.5 > 0.75, false) AS skewed
FROM c"""

PRICE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT precio AS x FROM {_T} WHERE precio IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1
                  ELSE least(greatest(floor((x - lo) / ((hi - lo) / 30))::INT + 1, 1), 30) END
             AS bin FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY 1)
SELECT g.bin::INT AS bin, lo + (g.bin - 1) * ((hi - lo) / 30) AS lower,
       lo + g.bin * ((hi - lo) / 30) AS upper, coalesce(n, 0) AS n
FROM range(1, 31) g(bin) CROSS JOIN r LEFT JOIN c ON c.bin = g.bin"""

BOX_STATISTICS_SQL = f"""
WITH x AS (SELECT tipodepropiedad AS grp, precio AS v FROM {_T}
           WHERE tipodepropiedad IS NOT NULL AND precio IS NOT NULL),
q AS (SELECT grp, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM x GROUP BY 1)
SELECT grp, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median,
  any_value(q3) AS q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE NOT (v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)))
    AS n_outliers
FROM x JOIN q USING (grp) GROUP BY grp"""

TREND_LINE_SQL = f"""
WITH d AS (SELECT tipodepropiedad, metroscubiertos AS x, precio AS y FROM {_T}
           WHERE metroscubiertos IS NOT NULL AND precio IS NOT NULL)
SELECT 'all' AS scope, NULL::VARCHAR AS grp,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0
       THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
  count(*) AS n FROM d
UNION ALL
SELECT 'type', tipodepropiedad,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0
       THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END,
  count(*) FROM d WHERE tipodepropiedad IS NOT NULL GROUP BY tipodepropiedad"""

MEDIAN_UNIT_PRICE_BY_AGE_SQL = f"""
WITH u AS (SELECT antiguedad, precio / metrostotales AS unit FROM {_T}
           WHERE antiguedad IS NOT NULL)
SELECT antiguedad, median(unit) AS median_unit, count(*) AS n FROM u
WHERE unit IS NOT NULL AND isfinite(unit) GROUP BY 1"""

CORRELATION_BY_TYPE_SQL = f"""
SELECT tipodepropiedad,
  CASE WHEN count(*) FILTER (WHERE precio IS NOT NULL AND metroscubiertos IS NOT NULL) >= 2
        AND var_pop(precio) FILTER (WHERE metroscubiertos IS NOT NULL) > 0
        AND var_pop(metroscubiertos) FILTER (WHERE precio IS NOT NULL) > 0
       THEN corr(precio, metroscubiertos) END AS r_covered,
  CASE WHEN count(*) FILTER (WHERE precio IS NOT NULL AND metrostotales IS NOT NULL) >= 2
        AND var_pop(precio) FILTER (WHERE metrostotales IS NOT NULL) > 0
        AND var_pop(metrostotales) FILTER (WHERE precio IS NOT NULL) > 0
       THEN corr(precio, metrostotales) END AS r_total,
  count(*) AS n_rows
FROM {_T} WHERE tipodepropiedad IS NOT NULL GROUP BY 1"""

TARGET_CORRELATION_SQL = f"""
WITH t AS {_T},
r AS (
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CASE WHEN '{c}' = 'precio' THEN 1.0 ELSE abs(corr({c}, precio)) END
       AS abs_r, count(*) FILTER (WHERE {c} IS NOT NULL AND precio IS NOT NULL) AS n,
       var_pop({c}) FILTER (WHERE precio IS NOT NULL) AS v FROM t""" for c in NUMS) + """)
SELECT column_name, abs_r FROM r WHERE n >= 2 AND v > 0 AND abs_r >= 0.5"""


def monthly_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per square metre by month, for the country and for each province, and
    its ratio to the same month a year earlier.

    Outliers of each property type are left out.  ``month`` is like 201602.  Months without
    listings have no row, and the ratio is null where the earlier month has none.
    """
    df = T.train_listings(spark, folder, ["id", "tipodepropiedad", "provincia", "fecha",
                                          "metrostotales", "metroscubiertos", "precio"])
    ratio = C.unit_ratio("precio", F.coalesce("metrostotales", "metroscubiertos"))
    kept = C.group_iqr_filter(df, "tipodepropiedad", ratio, value_name="ratio").select(
        "provincia", "ratio", (F.year("fecha") * 100 + F.month("fecha")).alias("month"))
    scopes = F.array(F.struct(F.lit("country").alias("scope"), F.lit(None).cast("string").alias("of")),
                     F.struct(F.lit("province").alias("scope"), F.col("provincia").alias("of")))
    rows = (kept.select("month", "ratio", F.explode(scopes).alias("_s"))
            .select(F.col("_s.scope").alias("scope"), F.col("_s.of").alias("provincia"),
                    "month", "ratio").where("scope = 'country' or provincia is not null"))
    medians = exact_median(rows, ["scope", "provincia", "month"], "ratio", "median_unit")
    year_before = (Window.partitionBy("scope", "provincia").orderBy("month")
                   .rangeBetween(-100, -100))
    return medians.select("scope", "provincia", "month", "n", "median_unit", F.try_divide(
        F.col("median_unit"), F.max("median_unit").over(year_before)).alias("year_ratio"))


MONTHLY_PRICE_INDEX_SQL = """
WITH t AS (SELECT DISTINCT * FROM listings_train),
r AS (SELECT tipodepropiedad, provincia, 100 * year(fecha) + month(fecha) AS month,
             precio / nullif(coalesce(metrostotales, metroscubiertos), 0) AS ratio FROM t),
q AS (SELECT tipodepropiedad, quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.75) AS q3
      FROM r WHERE ratio IS NOT NULL GROUP BY 1),
k AS (SELECT provincia, month, ratio FROM r LEFT JOIN q USING (tipodepropiedad)
      WHERE ratio IS NOT NULL AND (tipodepropiedad IS NULL
        OR ratio BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))),
m AS (SELECT 'country' AS scope, NULL AS provincia, month, count(*) AS n,
             median(ratio) AS median_unit FROM k GROUP BY month
      UNION ALL
      SELECT 'province', provincia, month, count(*), median(ratio) FROM k
      WHERE provincia IS NOT NULL GROUP BY provincia, month)
SELECT m.*, m.median_unit / nullif(e.median_unit, 0) AS year_ratio
FROM m LEFT JOIN m e ON e.scope = m.scope AND e.month = m.month - 100
  AND e.provincia IS NOT DISTINCT FROM m.provincia
"""
