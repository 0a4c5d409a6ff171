"""Packing documents into training sequences of balanced attention cost.

A piece of n tokens costs ``linear * n + quadratic * n * n``, as attention stays inside a
document.  Documents go, longest first, to the cheapest sequence that still has room for
them, so sequences of one batch take about equally long.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tasador.llm.word_encoder import encoded_slices

# Tokens that a task packs together: 512 sequences of 4,096.
WINDOW_TOKENS = 1 << 21


def assign(lengths: np.ndarray, capacity: int, linear: float = 1.0,
           quadratic: float = 1 / 4096) -> list[tuple[int, int, int, int, int]]:
    """Place documents into sequences: ``(document, start, length, sequence, offset)``.

    Whole multiples of ``capacity`` are cut off as full sequences first.  The rest is
    assigned by cost.  There are just as many sequences as the tokens fill; the last ones
    have the lengths of the binary digits of what is left over, so no place stays empty.  A
    document that fits nowhere is cut over the sequences with the most room.
    """
    placed, used = [], 0
    rest = []
    for doc, size in enumerate(lengths.tolist()):
        start = 0
        while size - start >= capacity:
            placed.append((doc, start, capacity, used, 0))
            start, used = start + capacity, used + 1
        if size > start:
            rest.append((start - size, doc, start))
    tokens = -sum(r[0] for r in rest)
    left = tokens % capacity
    room = [capacity] * (tokens // capacity) + [
        1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]
    size = list(room)
    heap = [(0.0, k) for k in range(len(room))]  # cost so far, sequence

    def put(doc, start, length, k, cost):
        placed.append((doc, start, length, used + k, size[k] - room[k]))
        room[k] -= length
        if room[k]:
            heapq.heappush(heap, (cost + linear * length + quadratic * length * length, k))

    for minus, doc, start in sorted(rest):
        length, passed = -minus, []
        while heap and room[heap[0][1]] < length:
            passed.append(heapq.heappop(heap))
        if heap:
            cost, k = heapq.heappop(heap)
            put(doc, start, length, k, cost)
        else:
            passed.sort(key=lambda x: (-room[x[1]], x))
            while length:
                cost, k = passed.pop(0)
                own = min(length, room[k])
                put(doc, start, own, k, cost)
                start, length = start + own, length - own
        for x in passed:
            heapq.heappush(heap, x)
    return placed


def pack_by_cost(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
                 linear: float = 1.0, quadratic: float = 1 / 4096,
                 window: int = WINDOW_TOKENS) -> DataFrame:
    """Encode ``text`` of every row and pack all ids into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as
    little-endian unsigned 32-bit integers.  ``end_id`` closes each document; a null or
    empty text has that id alone.  Each task packs its own rows, ``window`` tokens at a
    time, so nothing is shuffled.  Rows with equal or null ids are separate documents.  An
    empty table gives no pieces.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(batches):
        base = TaskContext.get().partitionId() << 40
        held, tokens = [], 0

        def rows():
            nonlocal base
            keys = pa.concat_arrays([k for k, _, _ in held])
            ids = np.concatenate([i for _, i, _ in held])
            lens = np.concatenate([n for _, _, n in held])
            begins = np.cumsum(lens) - lens
            placed = np.array(assign(lens, capacity, linear, quadratic), np.int64).reshape(-1, 5)
            doc, start, length, sequence, offset = placed.T
            data, at = ids.tobytes(), 4 * (begins[doc] + start)
            yield pa.record_batch(
                [keys.take(pa.array(doc)), start, length, lens[doc], base + sequence, offset,
                 pa.array([data[a:b] for a, b in zip(at, at + 4 * length)], pa.binary())], names)
            base += int(sequence.max()) + 1

        for part in encoded_slices(batches, tokenizer, end_id):
            held.append(part)
            tokens += len(part[1])
            if tokens >= window:
                yield from rows()
                held, tokens = [], 0
        if held:
            yield from rows()

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")
