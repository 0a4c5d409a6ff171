"""Ridge from sums against ridge on a written-out matrix."""

from __future__ import annotations

import numpy as np
import pytest

from tasador.plans import ridge_jobs as J


@pytest.fixture(scope="module")
def matrix(spark, sf_small):
    """Training rows with all indicators as columns, and the test rows with the same."""
    rows = J.Ev.assign_fold(J.linear_rows(spark, sf_small), 5).collect()
    train, test = [r for r in rows if r.is_train], [r for r in rows if not r.is_train]
    kinds = [(c, v) for c in J.CATS for v in sorted({r[c] for r in train} - {None})]

    def design(some):
        return np.array([[1.0, *[r[f] for f in J.FEATURES], *[float(r[c] == v) for c, v in kinds]]
                         for r in some])
    return train, test, design(train), design(test)


def solved(x, y, alpha):
    penalty = np.eye(x.shape[1]) * alpha
    penalty[0, 0] = 0
    return np.linalg.solve(x.T @ x + penalty, x.T @ y)


def test_search_equals_written_out_matrix(spark, sf_small, matrix):
    train, _, x, _ = matrix
    y, fold = np.array([r.y for r in train]), np.array([r.fold for r in train])
    want = {a: np.mean([np.sqrt(np.mean((y[fold == f] - x[fold == f] @ solved(
        x[fold != f], y[fold != f], a)) ** 2)) for f in range(5)]) for a in J.RIDGE_ALPHAS}
    got = J.ridge_alpha_search(spark, sf_small).collect()
    assert {r.alpha: r.cv_rmse for r in got} == pytest.approx(want, rel=1e-6)
    assert [r.alpha for r in got if r.best] == [min(want, key=want.get)]


def test_prices_equal_written_out_matrix(spark, sf_small, tmp_path, matrix):
    train, test, x, z = matrix
    price = np.expm1(z @ solved(x, np.array([r.y for r in train]), 5.0))
    want = {r.id: None if r.metros is None else r.metros * p for r, p in zip(test, price)}
    got = {r.id: r.target for r in J.predict_prices_ridge(
        spark, sf_small, out=str(tmp_path / "prices")).collect()}
    assert got.keys() == want.keys()
    assert all(got[i] == (None if w is None else pytest.approx(w, rel=1e-5)) for i, w in want.items())
    assert spark.read.option("header", "true").csv(str(tmp_path / "prices")).columns == ["id", "target"]
