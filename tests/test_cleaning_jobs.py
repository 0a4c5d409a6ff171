import pytest

from tasador.plans import cleaning_jobs as J
from tests.oracle import assert_same, duck

CASES = [
    (J.province_mean_price, J.PROVINCE_MEAN_PRICE_SQL, ["provincia"]),
    (J.outliers_group_iqr, J.OUTLIERS_GROUP_IQR_SQL, ["id"]),
    (J.drop_invalid_area, J.DROP_INVALID_AREA_SQL, ["id"]),
    (J.sample_rows, J.SAMPLE_ROWS_SQL, ["id"]),
    (J.anti_join_ids, J.ANTI_JOIN_IDS_SQL, ["id"]),
    (J.fill_group_mode, J.FILL_GROUP_MODE_SQL, ["id"]),
    (J.habitable_flag, J.HABITABLE_FLAG_SQL, ["tipodepropiedad"]),
    (J.fill_by_null_share, J.FILL_BY_NULL_SHARE_SQL, ["id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), key)


def test_approximate_fence_stays_within_rank_bounds(spark, sf_mid):
    from pyspark.sql import functions as F

    from tasador.functions.quantiles import exact_quantiles, qname
    from tasador.operators import cleaning as C
    from tasador.sources import tables as T

    df = T.train_listings(spark, sf_mid, ["id", "tipodepropiedad", "metrostotales",
                                          "metroscubiertos", "precio"])
    ratio = C.unit_ratio("precio", F.coalesce("metrostotales", "metroscubiertos"))
    rows = df.withColumn("ratio", ratio).where(F.col("tipodepropiedad").isNotNull())
    probs = [0.24, 0.26, 0.74, 0.76]
    q = {r.tipodepropiedad: r for r in exact_quantiles(rows, ["tipodepropiedad"], "ratio",
                                                        probs).collect()}
    kept = {r.id for r in J.outliers_group_iqr_approx(spark, sf_mid).collect()}
    for r in rows.where(F.col("ratio").isNotNull()).collect():
        b = q[r.tipodepropiedad]
        q1m, q1p = b[qname(0.24)], b[qname(0.26)]
        q3m, q3p = b[qname(0.74)], b[qname(0.76)]
        tol = 1e-9 * (abs(q3p) + abs(q1m) + 1.0)
        if 2.5 * q1p - 1.5 * q3m + tol <= r.ratio <= 2.5 * q3m - 1.5 * q1p - tol:
            assert r.id in kept
        if not (2.5 * q1m - 1.5 * q3p - tol <= r.ratio <= 2.5 * q3p - 1.5 * q1m + tol):
            assert r.id not in kept
