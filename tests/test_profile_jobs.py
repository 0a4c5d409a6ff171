import pytest

from tasador.plans import profile_jobs as P
from tests.oracle import assert_same, duck

CASES = [
    (P.null_profile, P.NULL_PROFILE_SQL, ["column_name"]),
    (P.nulls_by_group, P.NULLS_BY_GROUP_SQL, ["tipodepropiedad"]),
    (P.area_consistency_counts, P.AREA_CONSISTENCY_COUNTS_SQL, None),
    (P.value_counts, P.VALUE_COUNTS_SQL, ["value"]),
    (P.zones_per_city, P.ZONES_PER_CITY_SQL, ["ciudad"]),
    (P.describe_numeric, P.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (P.tail_report, P.TAIL_REPORT_SQL, ["column_name"]),
    (P.top_cities, P.TOP_CITIES_SQL, ["ciudad"]),
    (P.correlation_matrix, P.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    (P.target_correlation, P.TARGET_CORRELATION_SQL, ["column_name"]),
    (P.correlation_by_type, P.CORRELATION_BY_TYPE_SQL, ["tipodepropiedad"]),
    (P.skewness_profile, P.SKEWNESS_PROFILE_SQL, ["column_name"]),
    (P.price_histogram, P.PRICE_HISTOGRAM_SQL, ["bin"]),
    (P.box_statistics, P.BOX_STATISTICS_SQL, ["grp"]),
    (P.trend_line, P.TREND_LINE_SQL, ["scope", "grp"]),
    (P.monthly_price_index, P.MONTHLY_PRICE_INDEX_SQL, ["scope", "provincia", "month"]),
    (P.median_unit_price_by_age, P.MEDIAN_UNIT_PRICE_BY_AGE_SQL, ["antiguedad"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), key, rel=1e-6, abs_=1e-9)


def test_side_reports(spark, sf_mid):
    shape = P.table_shape(spark, sf_mid).collect()[0]
    assert shape.n_columns == 23 and shape.n_rows > 0
    places = P.distinct_places(spark, sf_mid).collect()[0]
    assert places.n_cities > 0 and places.n_provinces > 0
    names = {r.column_name for r in P.columns_with_nulls(spark, sf_mid).collect()}
    assert "lat" in names and "id" not in names
