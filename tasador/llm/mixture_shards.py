"""Shards that all have the mixture of the whole corpus.

Rows are shuffled within their source by a seeded hash and numbered there.  The number's
share of the source's size is the row's place between 0 and 1.  Sorted by place, every
stretch of rows holds the sources in proportion; equal stretches are the shards.

Global numbering never sorts a source in one task.  The hash range, and later the range of
places, is cut into about sqrt(rows) even buckets: counts per bucket give the numbers
before it, and only the rows of a bucket are sorted together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interleave_sources(rows: DataFrame, shards: int, key: str = "doc_id",
                       source: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most, and each holds its share of every source to within
    a row or two.  Null sources form one source.  Rows with a null or repeated key are kept
    as they are; which of them comes first is open.  An empty table stays empty.  The result
    has the columns of ``rows`` and those two, so ``rows`` may not have columns so named.
    """
    total = rows.count()
    bits = math.ceil(math.log2(total) / 2) if total > 1 else 0
    mark = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)
    known = F.concat(F.col(source).isNull().cast("string"),
                     F.coalesce(F.col(source).cast("string"), F.lit("")))
    held = rows.columns
    base = rows.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(held)],
                       known.alias("source"), mark.alias("mark"),
                       F.shiftright(mark, 63 - bits).alias("bucket"))

    def before(*by: str) -> Column:
        window = Window.partitionBy(*by).orderBy("bucket")
        return F.coalesce(F.sum("held").over(
            window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    counts = (base.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("held"))
              .select("source", "bucket", before("source").alias("before"),
                      F.sum("held").over(Window.partitionBy("source")).alias("size")))
    number = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("mark"))
    place = (F.col("before") + F.col("number") - 0.5) / F.col("size")
    placed = (base.withColumn("number", number).join(counts, ["source", "bucket"])
              .withColumn("place", place)
              .withColumn("bucket", F.floor(F.col("place") * (1 << bits))))
    counts = (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("held"))
              .select("bucket", before().alias("first")))
    number = F.row_number().over(Window.partitionBy("bucket").orderBy("place", "source", "mark"))
    at = F.col("first") + F.col("number") - 1
    shard = F.floor(at * shards / F.lit(max(total, 1)))
    return (placed.drop("before").withColumn("number", number).join(counts, "bucket")
            .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(held)],
                    shard.cast("int").alias("shard"),
                    (at - F.ceil(shard * total / F.lit(shards))).cast("long").alias("slot")))
