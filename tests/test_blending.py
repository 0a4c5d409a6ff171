import itertools

import numpy as np
import pytest

from tasador.operators.blending import fit_blend
from tasador.plans import metric_jobs as M
from tests.oracle import duck

FILLED_RUNS = """
WITH s AS (SELECT DISTINCT run_name, id, target FROM submissions),
m AS (SELECT id, avg(target) AS mean FROM s GROUP BY id HAVING count(target) > 0),
n AS (SELECT DISTINCT run_name FROM s)
SELECT m.id, list(coalesce(s.target, m.mean) ORDER BY n.run_name) AS targets,
       any_value(t.precio) AS precio
FROM m CROSS JOIN n LEFT JOIN s ON s.id = m.id AND s.run_name = n.run_name
LEFT JOIN (SELECT DISTINCT id, precio FROM listings_train) t ON t.id = m.id GROUP BY m.id"""


def test_weights_are_as_good_as_the_best_of_a_fine_grid(spark):
    rng = np.random.default_rng(5)
    actual = rng.lognormal(3, 1, 400)
    runs = np.stack([actual * rng.lognormal(0.2, 0.3, 400), actual * rng.lognormal(-0.3, 0.2, 400),
                     np.full(400, actual.mean())], axis=1)
    rows = spark.createDataFrame([(r.tolist(), float(a)) for r, a in zip(runs, actual)],
                                 "targets array<double>, actual double")
    weights = fit_blend(rows, 3)
    grid = [np.array([i, j, 100 - i - j]) / 100
            for i, j in itertools.product(range(101), repeat=2) if i + j <= 100]
    least = min(np.abs(runs @ w - actual).mean() for w in grid)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.abs(runs @ weights - actual).mean() <= 1.001 * least
    assert fit_blend(rows.where("false"), 3).tolist() == [1 / 3] * 3


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_blend_of_all_runs_beats_each_run_and_is_written(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    out = str(tmp_path / "blend")
    got = {r.id: r.target for r in M.blend_fitted_weights(spark, folder, out).collect()}
    rows = duck(folder, FILLED_RUNS)
    weights = [r.weight for r in spark.read.parquet(f"{out}/weights").orderBy("run_name").collect()]
    runs = np.stack(rows.targets.to_numpy())
    assert set(got) == set(rows.id) and len(got) == len(rows)
    assert [got[i] for i in rows.id] == pytest.approx((runs @ weights).tolist())
    known = rows.precio.notna().to_numpy()
    prices = rows.precio[known].to_numpy()[:, None]
    alone = np.abs(np.column_stack([runs[known], runs[known].mean(axis=1)]) - prices).mean(axis=0)
    assert np.abs(runs[known] @ weights - prices[:, 0]).mean() <= 1.001 * alone.min()
    written = spark.read.option("header", True).csv(f"{out}/submission")
    assert written.columns == ["id", "target"] and written.count() == len(got)


def test_blend_is_written_as_a_submission(spark, sf_small, tmp_path):
    blend = M.blend_predictions(spark, sf_small, out=str(tmp_path / "blend"))
    written = spark.read.option("header", True).csv(str(tmp_path / "blend"))
    assert written.columns == ["id", "target"] and written.count() == blend.count() > 0
