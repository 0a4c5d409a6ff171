"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.llm import jobs
from tasador.llm.storage import written
from tasador.sources.tables import read_table

STAGES = [
    ("language", jobs.keep_known_languages),
    ("copies", jobs.keep_one_copy),
    ("similar", jobs.keep_one_similar),
    ("mixture", jobs.mix_domains),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder.  Each stage gets the table that
    the one before it wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
