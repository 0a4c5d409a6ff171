"""Looking up corpus-wide values for the keys of many texts at once.

Texts are handled in slices of about two megabytes.  A slice lists each of its keys (words, pairs
of ids) once, however often they occur, so a key that is in every text costs one row a
slice.  The values come back to the slice, which is never larger than its texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21


def slice_numbers():
    """Numbers for the slices of a task that no other task gives."""
    number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
    while True:
        yield number
        number += 1


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 to 2**32 - 1, compressed; small ones take about a byte each."""
    import zstandard

    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: pa.BinaryScalar) -> np.ndarray:
    """The numbers that ``packed`` has compressed."""
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data.as_buffer()), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(-1).astype(np.int64)


def one_row(**columns) -> pa.RecordBatch:
    """A batch of one row; NumPy and Arrow arrays become lists, bytes stay as they are."""
    values = []
    for value in columns.values():
        if isinstance(value, int):
            values.append(pa.array([value], pa.int64()))
        elif isinstance(value, bytes):
            values.append(pa.array([value], pa.binary()))
        else:
            value = value if isinstance(value, pa.Array) else pa.array(value)
            values.append(pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value))
    return pa.record_batch(values, list(columns))


def look_up(slices: DataFrame, values: DataFrame,
            finish: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Join ``slices`` (``slice``, ``keys`` and other lists) with ``values`` by ``key``.

    ``finish`` gets one slice without its keys and the values found for them, in no order, each
    with the ``place`` of its key in the list.  It returns the rows of the slice.
    """
    asked = slices.select(F.col("slice").alias("asking"), F.posexplode("keys").alias("place", "key"))
    found = asked.join(values, "key").drop("key")
    return (slices.drop("keys").groupBy("slice").cogroup(found.groupBy("asking"))
            .applyInArrow(finish, schema))
