"""Stretches of text that repeat themselves, such as a phrase said over and over.

A run is a stretch of consecutive words in which words one period apart are equal, that holds
two periods at least and that can't be extended.  All runs of a text come from its sorted
suffixes.  Taken in the order of falling common prefixes, neighbouring suffixes are united
into classes, each an ordered set of positions.  Two positions that become neighbours in a
set at a distance within their common prefix are one period of a run apart.

Only texts in which a few consecutive words occur twice are sorted; no other has a run.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasador.llm.text_arrays import mix, text_slices, window_hashes, word_hashes, word_spans

LEAST_WORDS = 12
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and the common prefix of each with the next.

    Windows of 1, 2, 4, ... words are ranked from those of half their length until no two are
    equal.  The ranks then give the common prefixes, longest windows first.
    """
    n = len(words)
    _, rank = np.unique(words, return_inverse=True)
    ranks, size = [], 1
    while True:
        ranks.append(np.append(rank, -1))
        if rank.max() == n - 1:
            break
        half = np.zeros(n, np.int64)
        half[:max(n - size, 0)] = rank[size:] + 1
        _, rank = np.unique(rank * (n + 1) + half, return_inverse=True)
        size *= 2
    order = np.argsort(rank)
    common = np.zeros(n - 1, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][order[:-1] + common] == ranks[k][order[1:] + common]
        common += same.astype(np.int64) << k
    return order, common


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """``(start, length, period)`` of each run of ``least`` words or more, by start and then
    period.  ``words`` are numbers that are equal for equal words."""
    if len(words) < 2:
        return np.zeros((0, 3), np.int64)
    order, common = sorted_suffixes(words)
    places = np.flatnonzero(common >= (least + 1) // 2)
    places = places[np.argsort(-common[places], kind="stable")]
    word = words.tolist()
    owner: dict[int, int] = {}  # a position's class; alone it is its own
    members: dict[int, list[int]] = {}
    after: dict[int, int] = {}  # the next position in the class
    runs, seeds = [], []
    level = 0

    def seed(i: int, j: int):
        period = j - i
        if period <= level and level + period >= least and (i == 0 or word[i - 1] != word[j - 1]):
            seeds.append((i, j))

    def grow():
        """Seeds whose positions are still neighbours once all classes of a level are united."""
        runs.extend((i, level + j - i, j - i) for i, j in seeds if after[i] == j)
        seeds.clear()

    for x, y, prefix in zip(order[places].tolist(), order[places + 1].tolist(),
                            common[places].tolist()):
        if prefix != level:
            grow()
            level = prefix
        x, y = owner.get(x, x), owner.get(y, y)
        large, small = members.pop(x, None) or [x], members.pop(y, None) or [y]
        if len(large) < len(small):
            large, small, x = small, large, y
        last = -1
        for position in small:
            at = bisect(large, position)
            if at:
                before = large[at - 1]
                after[before] = position
                if before != last:
                    seed(before, position)
            if at < len(large):
                after[position] = large[at]
                seed(position, large[at])
            large.insert(at, position)
            owner[position] = x
            last = position
        members[x] = large
    grow()
    runs.sort(key=lambda run: (run[0], run[2]))
    return np.array(runs, np.int64).reshape(-1, 3)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that stand in no run, or in the first period of every run they are in."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def repeating(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Whether each text has ``size`` consecutive words twice, or seems to by their hashes."""
    windows = window_hashes(hashes, size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(windows)]
    whole = np.arange(len(windows)) + size <= first[text + 1]
    keys, text = mix(windows[whole] + mix(text[whole].astype(np.uint64) + np.uint64(1))), text[whole]
    order = np.argsort(keys)
    twice = order[1:][keys[order[1:]] == keys[order[:-1]]]
    return np.bincount(text[twice], minlength=len(first) - 1) > 0


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find the runs of every text and keep the first period of each.

    Words are separated by spaces and the control characters 9 to 13.  Returns one row per
    document: ``doc_id``, ``runs`` (structs of start, length and period in words, by start and
    then period) and ``collapsed``, the words that are left, joined by single spaces.  A null
    or empty text has no runs and an empty ``collapsed``.  Null and repeated ids are returned
    as they are; an empty table gives an empty result; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                starts, ends, first = word_spans(part.data, part.offsets)
                again = repeating(word_hashes(part.data, starts, ends), first, (least + 1) // 2)
                raw, cuts = part.data.tobytes(), part.offsets.tolist()
                texts, found, counts = [], [], []
                for k, check in enumerate(again.tolist()):
                    words = raw[cuts[k]:cuts[k + 1]].split()
                    runs = np.zeros((0, 3), np.int64)
                    if check:
                        numbers: dict[bytes, int] = {}
                        runs = find_runs(np.array(
                            [numbers.setdefault(w, len(numbers)) for w in words], np.int64), least)
                        if len(runs):
                            words = without_repeats(words, runs)
                    texts.append(b" ".join(words).decode())
                    found.append(runs)
                    counts.append(len(runs))
                fields = [pa.array(c) for c in np.concatenate(found).T.copy()]
                yield pa.record_batch(
                    [batch.column(0).slice(part.first, part.last - part.first),
                     pa.ListArray.from_arrays(
                         pa.array(np.r_[0, np.cumsum(counts)], pa.int32()),
                         pa.StructArray.from_arrays(fields, fields=list(RUN))),
                     pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, "
                "collapsed string")


