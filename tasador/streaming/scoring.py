"""Micro-batch scoring of new listing files with fitted state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tasador.sources.tables import LISTING_TYPES


def listing_stream(spark: SparkSession, source_dir: str, max_files: int = 16) -> DataFrame:
    """Unlabelled listing files (Parquet) appearing under ``source_dir``."""
    schema = ", ".join(f"{c} {t}" for c, t in LISTING_TYPES.items() if c != "precio")
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(source_dir))


def score_stream(stream: DataFrame, score: Callable[[DataFrame], DataFrame], sink_dir: str,
                 checkpoint_dir: str, once: bool = False) -> StreamingQuery:
    """Apply ``score`` (a function of a batch DataFrame returning ``(id, target)``) to
    each micro-batch and append the predictions to ``sink_dir`` as Parquet.

    Within a batch, repeated listings (same id) are scored once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["id"]).withColumn("is_train", F.lit(False))
        (score(rows).select("id", "target").withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").parquet(sink_dir))

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()
