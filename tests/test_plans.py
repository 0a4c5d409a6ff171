"""Plan checks: no row-at-a-time Python UDFs, and scans read only needed columns."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tasador.plans import (cleaning_jobs, encoding_jobs, feature_jobs, metric_jobs,
                           profile_jobs, recipe_jobs)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [cleaning_jobs.province_mean_price, cleaning_jobs.outliers_group_iqr,
        cleaning_jobs.fill_group_mode, encoding_jobs.target_encode, feature_jobs.standardize,
        metric_jobs.rmse_mae, profile_jobs.describe_numeric, recipe_jobs.clean_standard,
        recipe_jobs.clean_rebased, recipe_jobs.clean_log_area]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_python_udf(spark, sf_small, job):
    plan = physical_plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_is_pruned_to_needed_columns(spark, sf_small):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = cleaning_jobs.province_mean_price(spark, sf_small)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert "descripcion" not in cols and "titulo" not in cols and "lat" not in cols


@pytest.mark.parametrize("job", [recipe_jobs.clean_standard, recipe_jobs.clean_compact,
                                 recipe_jobs.clean_rebased, recipe_jobs.clean_log_area],
                         ids=lambda j: j.__name__)
def test_recipes_read_each_table_three_times_at_most(spark, sf_small, monkeypatch, job):
    plans, checkpoint = [], DataFrame.checkpoint

    def noted(df, *args, **options):
        plans.append(physical_plan(df))
        return checkpoint(df, *args, **options)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", noted)
    plans.append(physical_plan(job(spark, sf_small)))
    for table in ("listings_train", "listings_test"):
        assert sum(len(re.findall(rf"FileScan parquet.*{table}", p)) for p in plans) <= 3
