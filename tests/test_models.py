import math

import numpy as np
import pandas as pd
import pytest

from tasador.operators import encoders as E
from tasador.operators import linear as L
from tasador.operators.segmented import cubic_ridge_points
from tasador.plans import model_jobs as M


@pytest.fixture(scope="module")
def log_rows(spark, sf_mid):
    rows = M._log_unit_price_rows(spark, sf_mid).toPandas()
    return rows


def test_ridge_matches_closed_form(spark, sf_mid, log_rows):
    got = {r.feature: r.coefficient for r in M.ridge_regression(spark, sf_mid).collect()}
    x = log_rows[M.LINEAR_FEATURES].to_numpy(float)
    y = log_rows["y"].to_numpy(float)
    xc, yc = x - x.mean(0), y - y.mean()
    b = np.linalg.solve(xc.T @ xc + 5.0 * np.eye(x.shape[1]), xc.T @ yc)
    b0 = y.mean() - x.mean(0) @ b
    for f, v in zip(M.LINEAR_FEATURES, b):
        assert got[f] == pytest.approx(v, rel=1e-6, abs=1e-9)
    assert got["intercept"] == pytest.approx(b0, rel=1e-6)


def test_lasso_satisfies_optimality(spark, sf_mid, log_rows):
    alpha = 0.01
    got = {r.feature: r.coefficient for r in M.lasso_regression(spark, sf_mid).collect()}
    x = log_rows[M.LINEAR_FEATURES].to_numpy(float)
    y = log_rows["y"].to_numpy(float)
    b = np.array([got[f] for f in M.LINEAR_FEATURES])
    r = y - got["intercept"] - x @ b
    assert abs(r.mean()) < 1e-8
    grad = -(x.T @ r) / len(y)
    for j, bj in enumerate(b):
        if bj != 0:
            assert grad[j] == pytest.approx(-alpha * np.sign(bj), abs=1e-6)
        else:
            assert abs(grad[j]) <= alpha + 1e-6
    assert any(v == 0.0 for v in b)


def test_linear_svr_objective_near_minimum(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = x @ np.array([3.0, -2.0, 0.5]) + 10 + rng.laplace(scale=2.0, size=400)
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y}))
    model, obj = L.fit_linear_svr(df, ["a", "b", "c"], "y", max_iter=60, rel_tol=1e-9)
    w, b = np.zeros(3), 0.0
    for _ in range(500):
        r = y - b - x @ w
        u = 1.0 / np.maximum(np.abs(r), 1e-9)
        a = np.zeros((4, 4))
        a[:3, :3] = (x * u[:, None]).T @ x + np.eye(3)
        a[:3, 3] = a[3, :3] = (x * u[:, None]).sum(0)
        a[3, 3] = u.sum()
        sol = np.linalg.solve(a, np.concatenate([(x * u[:, None]).T @ y, [(u * y).sum()]]))
        w, b = sol[:3], sol[3]
    best = 0.5 * w @ w + np.abs(y - b - x @ w).sum()
    assert obj <= best * 1.01
    assert L.svr_objective(df, model, "y") == pytest.approx(obj, rel=1e-9)


def test_cubic_ridge_matches_normal_equations():
    pts = pd.DataFrame({"a": [1.0, 5.0, 12.0, 20.0, 33.0], "m": [10.0, 9.0, 8.5, 7.0, 7.5]})
    got = np.array(cubic_ridge_points(pts, 1.0))
    a = pts["a"].to_numpy()
    design = np.column_stack([np.ones_like(a), a, a ** 2, a ** 3])
    want = np.linalg.solve(design.T @ design + np.diag([0, 1.0, 1.0, 1.0]),
                           design.T @ pts["m"].to_numpy())
    assert np.allclose(got, want, rtol=1e-6, atol=1e-9)


def test_encoder_small_cases(spark):
    train = spark.createDataFrame([(1, "A", 100.0), (2, "A", 200.0), (3, "A", 300.0),
                                   (4, "B", 600.0)], "id long, c string, precio double")
    rows = spark.createDataFrame([(5, "A"), (6, "B"), (7, "C"), (8, None)], "id long, c string")
    t = {r.id: r.c_target for r in E.fit_target_encoder(train, ["c"], "precio")
         .transform(rows).collect()}
    assert t[5] == pytest.approx(211.920292, abs=1e-6) and t[6] == 300 and t[7] == 300
    assert t[8] == 300
    cb = {r.id: r.c_cb for r in E.fit_catboost_encoder(train, ["c"], "precio")
          .transform(rows).collect()}
    assert (cb[5], cb[6], cb[7]) == (225, 450, 300)
    colours = spark.createDataFrame([(1, "red"), (2, "red"), (3, "green"), (4, "blue"),
                                     (5, None)], "id long, c string")
    oh = E.fit_onehot_encoder(colours, ["c"])
    assert [r.value for r in oh.slot_names("c").collect()] == ["blue", "green", "red", None]
    arrays = {r.id: r.c_oh for r in oh.transform(colours).collect()}
    assert arrays[1] == [0, 0, 1, 0] and arrays[5] == [0, 0, 0, 1]


def test_boosting_beats_mean_on_holdout(spark, sf_mid):
    params = {"n_trees": 20, "max_depth": 6, "step": 0.1, "subsample": 0.8, "colsample": 0.8}
    res = {(r.model, r.side): r for r in M.holdout_errors(
        spark, sf_mid, "boosting", "rebased", M.REBASED_FEATURES, params).collect()}
    assert res[("boosting", "test")].mae < res[("mean", "test")].mae


def test_pricing_jobs_cover_every_test_listing(spark, sf_small):
    test_ids = {r.id for r in spark.read.parquet(f"{sf_small}/listings_test.parquet")
                .select("id").distinct().collect()}
    for job in (M.predict_prices_boosting, M.mean_baseline, M.linear_regression,
                M.segmented_regression):
        out = job(spark, sf_small).collect()
        assert {r.id for r in out} == test_ids, job.__name__
        assert all(r.target is not None and math.isfinite(r.target) for r in out
                   if job is not M.segmented_regression)
