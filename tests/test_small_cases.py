"""Hand-computed cases for the operators, including nulls and boundary values."""

import math

import pytest
from pyspark.sql import functions as F

from tasador.functions.dates import age_band, rebase_age
from tasador.functions.hashing import md5_prefix, signed_bucket
from tasador.functions.quantiles import exact_quantiles, iqr_fences, qname
from tasador.operators import cleaning as C
from tasador.operators import evaluation as Ev
from tasador.operators import features as Fe


def test_iqr_fence_on_one_to_seven_and_hundred(spark):
    df = spark.createDataFrame([("t", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 100]],
                               "g string, v double")
    f = iqr_fences(df, ["g"], "v").collect()[0]
    assert (f.q1, f.q3, f.lower, f.upper) == (2.75, 6.25, -2.5, 11.5)
    kept = C.group_iqr_filter(df.withColumn("id", F.monotonically_increasing_id()), "g", "v")
    assert sorted(r.v for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_exact_quantiles_match_percentile_with_hot_group(spark):
    rows = [("hot", float(i % 97)) for i in range(3000)] + [("cold", float(i)) for i in range(7)]
    rows += [("hot", None), (None, 5.0), (None, 9.0), ("mixed", -3.0), ("mixed", 0.0),
             ("mixed", -3.5), ("mixed", 1e-300), ("mixed", 2e300)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    want = {r.g: r for r in df.where("v is not null").groupBy("g").agg(
        F.percentile("v", probs).alias("q"), F.count("v").alias("n")).collect()}
    assert set(got) == set(want)
    for g, w in want.items():
        assert got[g].n == w.n
        for i, p in enumerate(probs):
            assert got[g][qname(p)] == pytest.approx(w.q[i], rel=1e-12)


@pytest.mark.parametrize("cached, reuse", [(True, "true"), (False, "false")])
def test_exact_quantiles_of_a_large_group(spark, cached, reuse):
    df = spark.range(2_400_000).selectExpr("1 as g", "cast(xxhash64(id) % 1000003 as double) v")
    df = df.cache() if cached else df
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = exact_quantiles(df, ["g"], "v", [0.25, 0.75]).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = df.agg(F.percentile("v", [0.25, 0.75])).first()[0]
    df.unpersist()
    assert [got[qname(0.25)], got[qname(0.75)]] == pytest.approx(want, rel=1e-12)


def test_group_mode_fill_ties_to_smallest(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "a", 1.0), (3, "a", 2.0), (4, "a", 2.0),
                                (5, "a", None), (6, None, None)], "id long, g string, v double")
    out = {r.id: r.v for r in C.fill_from_group_modes(df, "v", [["g"]], 0.0).collect()}
    assert out[5] == 1.0 and out[6] == 0.0


def test_null_share_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(1, "T", None, 10.0), (2, "T", None, None), (3, "T", 5.0, None),
                                (4, "T", 6.0, 7.0), (5, "T", 8.0, 9.0), (6, None, None, 3.0)],
                               "id long, tipodepropiedad string, metroscubiertos double, "
                               "metrostotales double")
    out = {r.id: (r.metroscubiertos, r.metrostotales)
           for r in C.fill_by_null_share(df).collect()}
    assert out[1] == (0.0, 10.0) and out[2] == (0.0, 0.0) and out[3] == (5.0, 0.0)
    assert out[6] == (None, 3.0)


def test_habitable_tie_favours_value(spark):
    df = spark.createDataFrame([("T", 1.0, None), ("T", None, None), ("L", None, None)],
                               "tipodepropiedad string, banos double, habitaciones double")
    out = {r.tipodepropiedad: r.habitable for r in C.habitable_by_group(df).collect()}
    assert out == {"T": True, "L": False}


def test_age_band_and_rebase(spark):
    df = spark.createDataFrame([(20.0,), (21.0,), (40.0,), (41.0,), (60.0,), (61.0,), (None,)],
                               "a double")
    assert [r.b for r in df.select(age_band(F.col("a")).alias("b")).collect()] == \
        [1, 2, 2, 3, 3, 4, None]
    ages = spark.createDataFrame([(5.0, "2013-06-01 00:00:00"), (None, "2013-06-01 00:00:00")],
                                 "a double, t string").withColumn(
        "t", F.col("t").cast("timestamp_ntz"))
    got = [r.r for r in ages.select(F.coalesce(rebase_age(F.col("a"), F.col("t")),
                                               F.lit(0.0)).alias("r")).collect()]
    assert got == [8.0, 0.0]


def test_word_hash_bucket_and_sign(spark):
    r = spark.range(1).select(md5_prefix(F.lit("jardin")).alias("h"),
                              *[c.alias(n) for c, n in zip(signed_bucket(F.lit("jardin"), 30),
                                                           ["b", "s"])]).collect()[0]
    assert (r.h, r.b, r.s) == (3169158699, 9, -1.0)


def test_skewness_is_population_form(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert Fe.fit_skewness(df, ["x"]).collect()[0].x == pytest.approx(1.0182, abs=1e-4)
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert Fe.fit_skewness(const, ["x"]).collect()[0].x is None


def test_metric_small_case(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0)], "y double, p double")
    m = Ev.regression_metrics(df, [], "y", "p").collect()[0]
    assert m.rmsle == pytest.approx(0.099744, abs=1e-6)
    assert m.rmse == pytest.approx(15.811388, abs=1e-6) and m.mae == 15
    acc = df.agg((100 - 100 * F.avg(F.abs(F.col("p") - F.col("y")) / F.col("y"))).alias("a"))
    assert acc.collect()[0].a == pytest.approx(90.0)
    le = spark.createDataFrame([(10.0, 1010.0), (1e6, 1e6 + 1000)], "y double, p double")
    errs = [abs(r.e) for r in le.select(Ev.log_error(F.col("y"), F.col("p")).alias("e")).collect()]
    assert errs[0] == pytest.approx(4.5208, abs=1e-4) and errs[1] == pytest.approx(0.0010, abs=1e-4)
    assert math.isfinite(errs[0])
