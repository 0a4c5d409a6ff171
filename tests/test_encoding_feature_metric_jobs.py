import pytest

from tasador.plans import encoding_jobs as E
from tasador.plans import feature_jobs as F
from tasador.plans import metric_jobs as M
from tests.oracle import assert_same, duck

CASES = [
    (E.target_encode, E.TARGET_ENCODE_SQL, ["id"]),
    (E.catboost_encode, E.CATBOOST_ENCODE_SQL, ["id"]),
    (E.count_encode, E.COUNT_ENCODE_SQL, ["id"]),
    (E.label_encode, E.LABEL_ENCODE_SQL, ["id"]),
    (E.one_hot_encode, E.ONE_HOT_ENCODE_SQL, ["id"]),
    (E.binary_encode, E.BINARY_ENCODE_SQL, ["id"]),
    (F.impute_statistic, F.IMPUTE_STATISTIC_SQL, ["id"]),
    (F.standardize, F.STANDARDIZE_SQL, ["id"]),
    (F.log_skewed_features, F.LOG_SKEWED_FEATURES_SQL, ["id"]),
    (F.polynomial_features, F.POLYNOMIAL_FEATURES_SQL, ["id"]),
    (F.convert_currency, F.CONVERT_CURRENCY_SQL, ["id"]),
    (M.train_test_split, M.TRAIN_TEST_SPLIT_SQL, ["id"]),
    (M.rmsle, M.RMSLE_SQL, ["run_name"]),
    (M.rmse_mae, M.RMSE_MAE_SQL, ["run_name"]),
    (M.mape_accuracy, M.MAPE_ACCURACY_SQL, ["run_name"]),
    (M.residual_analysis, M.RESIDUAL_ANALYSIS_SQL, ["id"]),
    (M.blend_predictions, M.BLEND_PREDICTIONS_SQL, ["id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), key, rel=1e-7)
