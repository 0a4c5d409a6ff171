"""Held-out prices against the price job run on tables that hold the same split."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.plans import audit_jobs as A
from tasador.plans import ridge_jobs as J
from tasador.sources import tables as T


@pytest.fixture(scope="module")
def audited(spark, sf_small):
    return {r.id: r for r in A.audit_asking_prices(spark, sf_small).collect()}


def split_prices(spark, listings, held, fitted, folder):
    listings.where(fitted).write.parquet(f"{folder}/listings_train.parquet")
    listings.where(held).drop("precio").write.parquet(f"{folder}/listings_test.parquet")
    return {r.id: r.target for r in J.predict_prices_ridge(spark, str(folder)).collect()}


def same(a, b):
    return a is b is None or a == pytest.approx(b, rel=1e-6)


def test_audit_equals_prices_of_a_written_split(spark, sf_small, tmp_path, audited):
    listings = J.Ev.assign_fold(T.read_table(spark, sf_small, "listings_train"), 5)
    want = split_prices(spark, listings.drop("fold"), J.Ev.hash_bucket(F.col("id"), 5, 0) == 2,
                        J.Ev.hash_bucket(F.col("id"), 5, 0) != 2, tmp_path)
    got = {i: r.expected for i, r in audited.items() if r.fold == 2}
    assert got.keys() == want.keys()
    assert all(same(got[i], want[i] or None) for i in want)
    assert len(audited) == listings.select("id").distinct().count()


def test_audit_marks_ratios_beyond_the_usual_spread(audited):
    logs = {i: math.log(r.ratio) for i, r in audited.items() if r.ratio}
    spread = math.sqrt(np.mean(np.square(list(logs.values()))))
    assert {i for i, r in audited.items() if r.suspect} == \
        {i for i, x in logs.items() if abs(x) > spread}


def test_backtest_equals_prices_of_a_written_split(spark, sf_small, tmp_path):
    rows = {r.anio: r for r in A.backtest_by_year(spark, sf_small).collect()}
    listings = T.read_table(spark, sf_small, "listings_train")
    year = max(rows)
    want = split_prices(spark, listings, F.year("fecha") == year, F.year("fecha") < year, tmp_path)
    known = {r.id: (r.precio, r.y) for r in listings.select(
        "id", "precio", F.year("fecha").alias("y")).distinct().collect()}
    mean = np.mean([p for p, y in known.values() if y < year])
    priced = {i: t for i, t in want.items() if t is not None}
    got = rows[year]
    assert min(rows) > min(y for _, y in known.values())
    assert got.n == len(priced)
    assert got.mae == pytest.approx(np.mean([abs(t - known[i][0]) for i, t in priced.items()]))
    assert got.baseline_mae == pytest.approx(np.mean([abs(mean - known[i][0]) for i in priced]))
    assert got.median_ratio == pytest.approx(
        np.median([known[i][0] / t for i, t in priced.items() if t > 0]))


def test_ranges_take_quantiles_of_their_type(spark, sf_small, audited):
    kinds = dict(T.train_listings(spark, sf_small, ["id", "tipodepropiedad"]).collect())
    ratios = {}
    for i, r in audited.items():
        if r.ratio:
            ratios.setdefault(kinds[i], []).append(r.ratio)
    every = [x for some in ratios.values() for x in some]
    rows = A.price_ranges(spark, sf_small).collect()
    assert len(rows) == T.read_table(spark, sf_small, "listings_test").select("id").distinct().count()
    for r in rows:
        own = ratios.get(r.tipodepropiedad, []) if r.tipodepropiedad else []
        low, high = np.quantile(own if len(own) >= A.TYPE_RATIOS else every, [0.1, 0.9])
        priced = r.target is not None and r.target > 0
        assert same(r.low, r.target * low if priced else None)
        assert same(r.high, r.target * high if priced else None)
