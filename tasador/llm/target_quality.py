"""Quality rules: text statistics, then likeness to a trusted corpus.

Two multinomials over hashed n-grams of four bytes are counted: one of trusted documents,
one of the whole corpus.  A document's score is the mean log-likelihood ratio of its
n-grams.  Ratios are whole numbers (millionths), so sums and verdicts are the same on every
run, however the rows are dealt.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.text_arrays import (WHITE_SPACE, mix, text_slices, window_hashes,
                                     word_hashes, word_spans)

BUCKET_BITS = 14
# Trusted documents that are read for the target multinomial, chosen by a hash of their id.
TRUSTED_LIMIT = 8_192
UNIT = 1_000_000

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LINE_ENDS = np.zeros(256, bool)
LINE_ENDS[10] = True


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of each text of a slice: words, code points in words, symbols, lines that
    repeat an earlier one, and words inside 3-word runs found twice or more."""
    starts, ends, first = word_spans(data, offsets)
    count = np.diff(first)
    texts = np.arange(len(count), dtype=np.uint64)
    full = ~WHITE_SPACE[data]
    letters = full & ((data & 0xC0) != 0x80)

    line, stop, line_first = word_spans(data, offsets, LINE_ENDS)
    inner = np.r_[0, np.cumsum(full)]
    of_text = np.repeat(texts, np.diff(line_first))
    worded = inner[stop] > inner[line]
    own = mix(word_hashes(data, line, stop)[worded] + of_text[worded])
    _, at = np.unique(own, return_index=True)
    distinct = np.bincount(of_text[worded][at].astype(np.int64), minlength=len(count))
    lines = np.bincount(of_text[worded].astype(np.int64), minlength=len(count))

    runs = window_hashes(word_hashes(data, starts, ends), 3)
    of_text = np.repeat(texts, count)
    again = np.zeros(len(starts), bool)
    inside = np.flatnonzero(of_text[:-2] == of_text[2:]) if len(starts) > 2 else starts[:0]
    if len(inside):
        _, which, times = np.unique(mix(runs[inside] + of_text[inside]),
                                    return_inverse=True, return_counts=True)
        at = inside[times[which] > 1]
        again[at] = again[at + 1] = again[at + 2] = True
    return {"n_words": count, "word_chars": _sums(letters, offsets),
            "n_symbols": _sums(SYMBOLS[data], offsets), "n_dup_lines": lines - distinct,
            "n_repeat_words": _sums(again, first)}


def _buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the four bytes that begin at each place but the last three."""
    if len(data) < 4:
        return np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    gram = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _inside(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end place of the n-grams of each text."""
    return offsets[:-1], np.maximum(offsets[1:] - 3, offsets[:-1])


def fit_ratios(docs: DataFrame, trusted: DataFrame, limit: int = TRUSTED_LIMIT) -> np.ndarray:
    """Log ratio, in millionths, of each bucket's share in trusted and in all documents.

    All of ``docs`` is counted for the corpus.  For the target, ``limit`` of the documents
    named by ``trusted`` (doc_id) are counted; the bound makes their list small enough to
    send to every task.  Both sides are smoothed by one n-gram per bucket.
    """
    chosen = (trusted.where("doc_id is not null").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
              .withColumn("trusted", F.lit(True)))

    def count(batches):
        size = 1 << BUCKET_BITS
        all_, good = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            flags = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(0)):
                own = np.r_[_buckets(part.data), np.zeros(min(3, len(part.data)), np.int64)]
                a, b = _inside(part.offsets)
                step = np.zeros(len(own) + 1, np.int64)
                np.add.at(step, a, 1)
                np.add.at(step, b, -1)
                inside = np.cumsum(step)[:-1] > 0
                all_ += np.bincount(own[inside], minlength=size)
                marked = np.repeat(flags[part.first:part.last], np.diff(part.offsets))
                good += np.bincount(own[inside & marked], minlength=size)
        found = np.flatnonzero(all_)
        yield pa.record_batch([pa.array(found), pa.array(all_[found]), pa.array(good[found])],
                              ["bucket", "corpus", "target"])

    counted = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
               .select("text", "trusted")
               .mapInArrow(count, "bucket long, corpus long, target long")
               .groupBy("bucket").agg(F.sum("corpus"), F.sum("target")).collect())
    counts = np.ones((2, 1 << BUCKET_BITS))
    for bucket, corpus, target in counted:
        counts[:, bucket] += corpus, target
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.rint(UNIT * np.log(shares[1] / shares[0])).astype(np.int64)


def judge_quality(docs: DataFrame, ratios: np.ndarray, least: float) -> DataFrame:
    """Statistics, score and verdict of every row.

    ``score`` is the mean log ratio of the text's n-grams, 0 for a text of under four bytes.
    ``base_failed`` is true for under 50 words, or if over half of the words lie in repeated
    3-word runs.  ``kept`` is true if neither that nor a score under ``least`` speaks against
    the text.  A null or empty text fails.  Null and repeated ids are returned as they are;
    an empty table gives an empty result; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = text_statistics(part.data, part.offsets)
                a, b = _inside(part.offsets)
                total = np.r_[0, np.cumsum(ratios[_buckets(part.data)])]
                last = len(total) - 1
                score = ((total[np.minimum(b, last)] - total[np.minimum(a, last)])
                         / np.maximum(b - a, 1) / UNIT)
                failed = (found["n_words"] < 50) | (
                    100 * found["n_repeat_words"] > 50 * found["n_words"])
                yield pa.record_batch(
                    [batch.column(0).slice(part.first, part.last - part.first),
                     *[pa.array(found[n], pa.int64()) for n in names], pa.array(failed),
                     pa.array(~failed & (score >= least)), pa.array(score)],
                    ["doc_id", *names, "base_failed", "kept", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, " + "".join(f"{n} long, " for n in names)
        + "base_failed boolean, kept boolean, score double")
