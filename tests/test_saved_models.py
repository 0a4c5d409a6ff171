"""Saved models price the same after loading, row by row and without training listings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tasador.plans import saved_models as S
from tasador.sources import tables as T


def unlabelled(spark, folder):
    return T.test_listings(spark, folder, [c for c in S.R.NUMERIC_RECIPE_COLUMNS if c != "precio"])


def test_new_export_is_priced(spark, sf_mid, tmp_path):
    out = str(tmp_path / "export")
    rows = S.price_new_export(spark, sf_mid, out, n_trees=5).collect()
    scan = S.CR.scan_typed(T.read_table(spark, sf_mid, "raw_records"))
    assert sorted((r.file_name, r.record_no, r.id, r.precio or -1) for r in rows) == sorted(
        (r.file_name, r.record_no, r.id, r.precio or -1) for r in scan.rows.collect())
    mean = S.labelled_listings(spark, sf_mid).agg(F.avg("precio")).first()[0]
    known = [r for r in rows if r.precio is not None]
    assert sum(abs(r.target - r.precio) for r in known) < sum(abs(mean - r.precio) for r in known)
    prices = spark.read.option("header", "true").csv(f"{out}/prices")
    assert prices.columns == ["id", "target"] and prices.count() == len(rows)
    assert spark.read.parquet(f"{out}/quarantine").where("reason is null").count() == 0
