"""Intermediate tables in the session's shared checkpoint folder.

A written table cuts the lineage: executors that are lost later cost a re-read, not a
recomputation.  Unlike ``checkpoint()`` it is compressed and read back by column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tasador.session import scratch_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no earlier call has returned, in the shared folder."""
    path = scratch_dir(spark, f"{name}-{uuid.uuid4().hex}")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return the table as read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
