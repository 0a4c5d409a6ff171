"""Exact deduplication of texts with streaming state.

Documents arrive as a stream of fingerprints.  A RocksDB state store keeps one entry per
digest, without expiry: how often it was seen, which document stays, and the file that
document is in.  More documents can follow later; the state goes on from where it was.
After a run the state is read back as a table.  Documents whose digest was seen more than
once are then compared byte by byte, so a clash of digests never joins different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.storage import new_folder, written

DIGEST_CHARACTERS = 64
# State on disk.  Stores take no space in advance: with many partitions that would be most
# of what they use.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_spaces(text: Column) -> Column:
    """The text without spaces and the control characters 9 to 13; empty for null."""
    return F.coalesce(F.translate(text, " \t\n\x0b\x0c\r", ""), F.lit(""))


def fingerprints(docs: DataFrame, digest_characters: int = DIGEST_CHARACTERS) -> DataFrame:
    """What the stream carries of each document: ``digest``, ``text_sha256``, ``doc_id``,
    ``points`` (characters of the original text), ``place`` (the file it is in) and ``row``,
    a number that tells repeated rows apart."""
    sha = F.sha2(without_spaces(F.col("text")).cast("binary"), 256)
    return docs.select(
        F.substring(sha, 1, digest_characters).alias("digest"), sha.alias("text_sha256"),
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("points"),
        F.input_file_name().alias("place"), F.monotonically_increasing_id().alias("row"))


def _staying() -> Column:
    """The document of a group that stays: most characters, then the smallest doc_id."""
    best = F.max(F.struct("points", (-F.col("doc_id")).alias("minus_id"), "place", "row"))
    return best.alias("best")


def remember(stream: DataFrame, state_folder: str) -> DataFrame:
    """Run a stream of fingerprints into the state in ``state_folder`` until no input is
    left, and return the whole state: ``digest``, ``best`` and ``seen``."""
    spark = stream.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (stream.groupBy("digest").agg(_staying(), F.count(F.lit(1)).alias("seen"))
         .writeStream.outputMode("update").format("noop")
         .option("checkpointLocation", state_folder).trigger(availableNow=True)
         .start().awaitTermination())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    state = spark.read.format("statestore").load(state_folder)
    best, seen = state.schema["value"].dataType.names
    return state.select(F.col("key")[state.schema["key"].dataType.names[0]].alias("digest"),
                        F.col("value")[best].alias("best"), F.col("value")[seen].alias("seen"))


def find_copies(docs: DataFrame, digest_characters: int = DIGEST_CHARACTERS,
                files_per_batch: int = 1_000) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Returns one row per document: ``doc_id``, ``keep_id`` (the document that stays: most
    characters in the original text, then the smallest doc_id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.  A null text is empty.  doc_id is a
    whole number; a null one stays only if its whole group has none.  If rows repeat the
    doc_id that stays, one of them is marked kept.  An empty table gives an empty result;
    other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "fingerprints")
    fingerprints(docs, digest_characters).write.parquet(folder)
    prints = spark.read.parquet(folder)
    if prints.isEmpty():
        state = prints.groupBy("digest").agg(_staying(), F.count(F.lit(1)).alias("seen"))
    else:
        stream = (spark.readStream.schema(prints.schema)
                  .option("maxFilesPerTrigger", files_per_batch).parquet(folder))
        state = remember(stream, new_folder(spark, "dedup-state"))
    found = written(
        prints.join(state, "digest").select(
            "digest", "text_sha256", "doc_id", "points", "place", "seen",
            (-F.col("best.minus_id")).alias("keep_id"),
            (F.col("row") == F.col("best.row")).alias("kept")), "copies")

    # Full bytes of every hit: a group is sound if its least and greatest texts are the same.
    hits = found.where("seen > 1").select("doc_id").distinct()
    text = without_spaces(F.col("text"))
    again = docs.select("doc_id", "text").join(hits, docs["doc_id"].eqNullSafe(hits["doc_id"]),
                                               "left_semi")
    digest = F.substring(F.sha2(text.cast("binary"), 256), 1, digest_characters)
    clashes = written(
        again.select(digest.alias("digest"), text.alias("text")).groupBy("digest")
        .agg(F.min("text").alias("least"), F.max("text").alias("most"))
        .where("least <> most").select("digest"), "clashes")
    columns = ["doc_id", "keep_id", F.col("seen").alias("group_size"), "kept", "text_sha256"]
    result = found.select(*columns)
    if not clashes.isEmpty():
        apart = written(docs.select("doc_id", "text").withColumn("plain", text)
                 .withColumn("digest", digest).join(clashes, "digest", "left_semi")
                 .withColumn("points", F.coalesce(F.length("text"), F.lit(0)))
                 .withColumns({"place": F.lit(""), "row": F.monotonically_increasing_id()}), "apart")
        groups = apart.groupBy("plain").agg(_staying(), F.count(F.lit(1)).alias("group_size"))
        result = (found.join(clashes, "digest", "left_anti")
                  .select(*columns)
                  .union(apart.join(groups, "plain").select(
                      "doc_id", -F.col("best.minus_id"), "group_size",
                      F.col("row") == F.col("best.row"),
                      F.sha2(F.col("plain").cast("binary"), 256))))
    return result
