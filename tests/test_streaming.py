import os
import tempfile

from pyspark.sql import functions as F

from tasador.plans import recipes as R
from tasador.sources import tables as T
from tasador.streaming.scoring import listing_stream, score_stream


def test_stream_scores_each_new_listing_once(spark, sf_small):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = (os.path.join(base, d) for d in ("in", "out", "ckpt"))
    test = T.read_table(spark, sf_small, "listings_test")
    test.write.parquet(src)
    train = R.listing_frame(spark, sf_small).where("is_train")
    model = R.fit_rebased(train)
    mean = train.agg(F.avg("precio").alias("_m"))

    def score(batch):
        cleaned = model.transform(batch.select(*[c for c in R.NUMERIC_RECIPE_COLUMNS if c != "precio"],
                                               "is_train").withColumn("precio", F.lit(None).cast("double")))
        return cleaned.crossJoin(mean).select("id", F.col("_m").alias("target"))

    q = score_stream(listing_stream(spark, src), score, sink, ckpt, once=True)
    q.awaitTermination(120)
    out = spark.read.parquet(sink)
    assert out.count() == test.select("id").distinct().count()
    assert out.select("id").distinct().count() == out.count()
