import pytest

from tasador.plans import recipe_jobs as R
from tests.oracle import assert_same, duck

CASES = [
    (R.clean_standard, R.CLEAN_STANDARD_SQL, ["id"]),
    (R.clean_compact, R.CLEAN_COMPACT_SQL, ["id"]),
    (R.clean_rebased, R.CLEAN_REBASED_SQL, ["id"]),
    (R.clean_log_area, R.CLEAN_LOG_AREA_SQL, ["id"]),
    (R.outliers_global_iqr, R.OUTLIERS_GLOBAL_IQR_SQL, ["id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), key, rel=1e-9)
