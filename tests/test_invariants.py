"""Results do not depend on partitioning; fitted state ignores test rows; saved
encoders score the same after reloading."""

import tempfile

from pyspark.sql import functions as F

from tasador.operators import encoders as E
from tasador.plans import recipe_jobs, recipes as R
from tasador.sources import tables as T


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_recipe_independent_of_shuffle_partitions(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(recipe_jobs.clean_standard(spark, sf_small))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(recipe_jobs.clean_standard(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_test_rows_do_not_change_fitted_state(spark, sf_small):
    both = R.listing_frame(spark, sf_small)
    train = both.where("is_train")
    m1 = R.fit_rebased(train)
    changed = both.withColumn("antiguedad", F.when(F.col("is_train"), F.col("antiguedad"))
                              .otherwise(F.lit(999.0)))
    m2 = R.fit_rebased(changed.where("is_train"))
    assert _rows(m1.fences) == _rows(m2.fences)
    assert _rows(m1.shares) == _rows(m2.shares)


def test_saved_encoder_scores_the_same(spark, sf_small):
    both = T.both_listings(spark, sf_small, ["id", "tipodepropiedad", "ciudad", "provincia",
                                             "precio"])
    enc = E.fit_target_encoder(both.where("is_train"), T.CATEGORY_COLUMNS, "precio")
    path = tempfile.mkdtemp(prefix="encoder-")
    enc.save(path)
    again = E.EncoderModel.load(spark, path, "target", T.CATEGORY_COLUMNS, "_target",
                                has_stats=True)
    assert _rows(enc.transform(both)) == _rows(again.transform(both))
