"""Token files whose id blocks are stored as compressed planes.

All ids of a corpus form one long run in ascending doc_id order.  It is cut into blocks
of a fixed number of ids.  A block is transposed, so that equal bytes (or bits) of
neighbouring ids lie together, and each plane is compressed with zstandard.  The high
planes of small ids are nearly constant and almost vanish.

A token folder holds two Parquet tables, so any store that Spark writes to will do and a
lost task is simply written again:

* ``blocks``: part, block, start (ids of the part before it), n_ids, planes, and for each
  document that reaches into the block its id, start in the part and length;
* ``index``: part and first_id, the position of the part's first id in the whole run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.llm.word_encoder import encoded_slices

BLOCK_IDS = 1 << 16


def split_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The byte (or bit) planes of unsigned 32-bit ids, lowest first."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        table = np.packbits(np.unpackbits(table, axis=1, bitorder="little"), axis=0)
    return [np.ascontiguousarray(plane).tobytes() for plane in table.T]


def join_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of 4 byte planes or 32 bit planes."""
    table = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=0, count=n), axis=1, bitorder="little")
    return np.ascontiguousarray(table).view("<u4").reshape(-1)


def write_token_planes(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                       block_ids: int = BLOCK_IDS, bits: bool = False) -> None:
    """Encode ``text`` of every row and write the token folder.

    ``tokenizer`` is a file of the ``tokenizers`` library that every worker can read;
    ``end_id`` closes each document.  A null or empty text gives that id alone.  Rows with
    equal doc_id follow each other in the order of their texts, null ids come first.  An
    empty table gives a folder without blocks.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        import zstandard

        part, block, start = TaskContext.get().partitionId(), 0, 0
        pack = zstandard.ZstdCompressor(level=3).compress
        ids = np.zeros(0, np.uint32)
        keys, begins, lens = None, np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows(count):
            nonlocal ids, start, block, keys, begins, lens
            while len(ids) >= count and len(ids):
                own, ids = ids[:block_ids], ids[block_ids:]
                here = int(np.searchsorted(begins, start + len(own)))
                yield pa.record_batch(
                    [pa.array([part], pa.int32()), pa.array([block], pa.int32()),
                     pa.array([start]), pa.array([len(own)], pa.int32()),
                     pa.array([[pack(p) for p in split_planes(own, bits)]], pa.list_(pa.binary())),
                     pa.ListArray.from_arrays(pa.array([0, here], pa.int32()), keys.slice(0, here)),
                     pa.array([begins[:here]], pa.list_(pa.int64())),
                     pa.array([lens[:here]], pa.list_(pa.int64()))],
                    ["part", "block", "start", "n_ids", "planes", "doc_ids", "starts", "lengths"])
                block, start = block + 1, start + len(own)
                over = int(np.searchsorted(begins + lens, start, "right"))
                keys, begins, lens = keys.slice(over), begins[over:], lens[over:]

        end = 0
        for more, new, sizes in encoded_slices(batches, tokenizer, end_id):
            keys = more if keys is None else pa.concat_arrays([keys, more])
            begins = np.append(begins, end + np.cumsum(sizes) - sizes)
            lens = np.append(lens, sizes)
            end += len(new)
            ids = np.append(ids, new)
            yield from rows(block_ids)
        yield from rows(1)

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"part int, block int, start long, n_ids int, planes array<binary>, "
                         f"doc_ids array<{kind}>, starts array<long>, lengths array<long>")
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))
    parts = docs.sparkSession.read.parquet(f"{folder}/blocks").groupBy("part").agg(
        F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first_id"))
     .write.parquet(f"{folder}/index"))


def read_token_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a token folder: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids``, its ids as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType

    def decode(whole: bool):
        """Documents that lie in one block, or the pieces of all others."""
        def run(batches):
            import zstandard

            unpack = zstandard.ZstdDecompressor().decompress
            for batch in batches:
                for row in range(batch.num_rows):
                    part, start, n, planes, keys, starts, lens = (
                        c[row] for c in batch.columns)
                    starts = starts.values.to_numpy(zero_copy_only=False)
                    lens = lens.values.to_numpy(zero_copy_only=False)
                    first, n = start.as_py(), n.as_py()
                    inside = (starts >= first) & (starts + lens <= first + n)
                    mine = np.flatnonzero(inside == whole)
                    if not len(mine):
                        continue
                    data = join_planes([unpack(p.as_buffer()) for p in planes], n).tobytes()
                    a = np.maximum(starts[mine], first) - first
                    b = np.minimum(starts[mine] + lens[mine], first + n) - first
                    yield pa.record_batch(
                        [pa.array([part.as_py()] * len(mine), pa.int32()),
                         keys.values.take(pa.array(mine)), pa.array(starts[mine]),
                         pa.array(lens[mine]), pa.array(a + first),
                         pa.array([data[4 * i:4 * j] for i, j in zip(a, b)], pa.binary())],
                        ["part", "doc_id", "begin", "n_tokens", "at", "ids"])
        return run

    columns = blocks.select("part", "start", "n_ids", "planes", "doc_ids", "starts", "lengths")
    schema = (f"part int, doc_id {kind.simpleString()}, begin long, n_tokens long, at long, "
              "ids binary")
    pieces = columns.mapInArrow(decode(False), schema)
    cut = (pieces.groupBy("part", "doc_id", "begin", "n_tokens")
           .agg(F.array_sort(F.collect_list(F.struct("at", "ids"))).alias("pieces"))
           .select("part", "doc_id", "begin", "n_tokens", F.aggregate(
               "pieces.ids", F.lit(b""), lambda all_, own: F.concat(all_, own)).alias("ids")))
    found = columns.mapInArrow(decode(True), schema).drop("at").unionByName(cut)
    return found.join(spark.read.parquet(f"{folder}/index"), "part").select(
        "doc_id", (F.col("first_id") + F.col("begin")).alias("start"), "n_tokens", "ids")
