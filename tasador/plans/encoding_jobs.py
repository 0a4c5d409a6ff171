"""Category encoding jobs: fit on distinct training listings, apply to both tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.operators import encoders as E
from tasador.sources import tables as T

CATS = T.CATEGORY_COLUMNS


def _both(spark, folder):
    return T.both_listings(spark, folder, ["id"] + CATS + ["precio"])


def _encode(spark, folder, fit, suffix) -> DataFrame:
    both = _both(spark, folder)
    train = both.where("is_train")
    model = fit(train)
    out = model.transform(both)
    return out.select("id", "is_train", *[f"{c}{suffix}" for c in CATS])


def target_encode(spark: SparkSession, folder: str, min_samples_leaf: float = 1.0,
                  smoothing: float = 1.0) -> DataFrame:
    """Type, city and province as the sigmoid-smoothed mean training price."""
    return _encode(spark, folder, lambda d: E.fit_target_encoder(
        d, CATS, "precio", min_samples_leaf, smoothing), "_target")


def catboost_encode(spark: SparkSession, folder: str, a: float = 1.0) -> DataFrame:
    """Type, city and province as the prior-smoothed mean training price."""
    return _encode(spark, folder, lambda d: E.fit_catboost_encoder(d, CATS, "precio", a), "_cb")


def count_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Type, city and province as their training row counts."""
    return _encode(spark, folder, lambda d: E.fit_count_encoder(d, CATS), "_count")


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Type, city and province as codes from 0 in sorted order of training values."""
    return _encode(spark, folder, lambda d: E.fit_label_encoder(d, CATS), "_code")


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Type, city and province as 0/1 arrays: sorted training values, then null."""
    return _encode(spark, folder, lambda d: E.fit_onehot_encoder(d, CATS), "_oh")


def binary_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Type, city and province as bits of an ordinal code fitted on both tables."""
    both = _both(spark, folder)
    model = E.fit_binary_encoder(both, CATS)
    return model.transform(both).select("id", "is_train", *[f"{c}_bits" for c in CATS])


_BOTH = """
bt AS (SELECT DISTINCT id, tipodepropiedad, ciudad, provincia, precio, true AS is_train
         FROM listings_train
         UNION ALL
         SELECT DISTINCT id, tipodepropiedad, ciudad, provincia, NULL, false
         FROM listings_test),
tr AS (SELECT * FROM bt WHERE is_train)"""

TARGET_ENCODE_SQL = "WITH" + _BOTH + """,
pr AS (SELECT avg(precio) AS prior FROM tr),
""" + ",\n".join(
    f"""e_{c} AS (SELECT {c} AS v, CASE WHEN count(*) = 1 THEN any_value(prior) ELSE
        (1 / (1 + exp(-(count(*) - 1) / 1))) * avg(precio)
        + (1 - 1 / (1 + exp(-(count(*) - 1) / 1))) * any_value(prior) END AS code
        FROM tr, pr WHERE {c} IS NOT NULL GROUP BY {c})""" for c in CATS) + """
SELECT b.id, b.is_train,
  coalesce(e_tipodepropiedad.code, pr.prior) AS tipodepropiedad_target,
  coalesce(e_ciudad.code, pr.prior) AS ciudad_target,
  coalesce(e_provincia.code, pr.prior) AS provincia_target
FROM bt b CROSS JOIN pr
LEFT JOIN e_tipodepropiedad ON b.tipodepropiedad = e_tipodepropiedad.v
LEFT JOIN e_ciudad ON b.ciudad = e_ciudad.v
LEFT JOIN e_provincia ON b.provincia = e_provincia.v
"""

CATBOOST_ENCODE_SQL = "WITH" + _BOTH + """,
pr AS (SELECT avg(precio) AS prior FROM tr),
""" + ",\n".join(
    f"""e_{c} AS (SELECT {c} AS v, (sum(precio) + any_value(prior)) / (count(*) + 1) AS code
        FROM tr, pr WHERE {c} IS NOT NULL GROUP BY {c})""" for c in CATS) + """
SELECT b.id, b.is_train,
  coalesce(e_tipodepropiedad.code, pr.prior) AS tipodepropiedad_cb,
  coalesce(e_ciudad.code, pr.prior) AS ciudad_cb,
  coalesce(e_provincia.code, pr.prior) AS provincia_cb
FROM bt b CROSS JOIN pr
LEFT JOIN e_tipodepropiedad ON b.tipodepropiedad = e_tipodepropiedad.v
LEFT JOIN e_ciudad ON b.ciudad = e_ciudad.v
LEFT JOIN e_provincia ON b.provincia = e_provincia.v
"""

COUNT_ENCODE_SQL = "WITH" + _BOTH + ",\n" + ",\n".join(
    f"""e_{c} AS (SELECT {c} AS v, count(*) AS code FROM tr WHERE {c} IS NOT NULL
        GROUP BY {c}),
    n_{c} AS (SELECT count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM tr)"""
    for c in CATS) + """
SELECT b.id, b.is_train,
""" + ",\n".join(
    f"""  CASE WHEN b.{c} IS NULL THEN n_{c}.nulls ELSE coalesce(e_{c}.code, 0) END
        AS {c}_count""" for c in CATS) + """
FROM bt b CROSS JOIN n_tipodepropiedad CROSS JOIN n_ciudad CROSS JOIN n_provincia
""" + "\n".join(f"LEFT JOIN e_{c} ON b.{c} = e_{c}.v" for c in CATS)

LABEL_ENCODE_SQL = "WITH" + _BOTH + ",\n" + ",\n".join(
    f"""e_{c} AS (SELECT v, (row_number() OVER (ORDER BY v COLLATE "binary") - 1)::INT
        AS code FROM (SELECT DISTINCT {c} AS v FROM tr WHERE {c} IS NOT NULL))"""
    for c in CATS) + """
SELECT b.id, b.is_train,
""" + ",\n".join(f"  coalesce(e_{c}.code, -1)::INT AS {c}_code" for c in CATS) + """
FROM bt b
""" + "\n".join(f"LEFT JOIN e_{c} ON b.{c} = e_{c}.v" for c in CATS)

ONE_HOT_ENCODE_SQL = "WITH" + _BOTH + ",\n" + ",\n".join(
    f"""e_{c} AS (SELECT v, (row_number() OVER (ORDER BY v COLLATE "binary") - 1)::INT
        AS code FROM (SELECT DISTINCT {c} AS v FROM tr WHERE {c} IS NOT NULL)),
    s_{c} AS (SELECT count(*) + 1 AS slots FROM e_{c})""" for c in CATS) + """
SELECT b.id, b.is_train,
""" + ",\n".join(
    f"""  list_transform(range(s_{c}.slots), lambda i: CASE WHEN i = (CASE WHEN b.{c} IS NULL
        THEN s_{c}.slots - 1 ELSE coalesce(e_{c}.code, -1) END) THEN 1 ELSE 0 END)::INT[]
        AS {c}_oh""" for c in CATS) + """
FROM bt b CROSS JOIN s_tipodepropiedad CROSS JOIN s_ciudad CROSS JOIN s_provincia
""" + "\n".join(f"LEFT JOIN e_{c} ON b.{c} = e_{c}.v" for c in CATS)

BINARY_ENCODE_SQL = "WITH" + _BOTH + ",\n" + ",\n".join(
    f"""e_{c} AS (SELECT v, row_number() OVER (ORDER BY f, v COLLATE "binary") AS code
        FROM (SELECT {c} AS v, min(id) AS f FROM bt WHERE {c} IS NOT NULL GROUP BY 1)),
    s_{c} AS (SELECT coalesce(length(bin(max(code))), 0) AS nb FROM e_{c})"""
    for c in CATS) + """
SELECT b.id, b.is_train,
""" + ",\n".join(
    f"""  list_transform(range(1, s_{c}.nb + 1),
        lambda i: ((coalesce(e_{c}.code, 0) >> (s_{c}.nb - i)) & 1))::INT[] AS {c}_bits"""
    for c in CATS) + """
FROM bt b CROSS JOIN s_tipodepropiedad CROSS JOIN s_ciudad CROSS JOIN s_provincia
""" + "\n".join(f"LEFT JOIN e_{c} ON b.{c} = e_{c}.v" for c in CATS)
