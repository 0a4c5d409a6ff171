"""Aligning the tokens of two tokenizers over the bytes of the same texts.

Each token points to the token that reaches farthest to the right among those that overlap
it.  Following the pointers leads to the last token of its group, the stretch between two
places where tokens of both kinds end.  The pointers of all tokens are doubled at once, so a
group of n tokens is labelled in log2(n) steps.

Both tokenizers always end a token before the space of a next word, so groups never cross
words.  Each distinct word is therefore aligned once and remembered.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.slice_lookup import (SLICE_BYTES, look_up, one_row, packed,
                                      slice_numbers, unpacked)
from tasador.llm.storage import written
from tasador.llm.text_arrays import spaced_words, text_slices, word_keys
from tasador.llm.word_encoder import KeyTable, Lists, WordEncoder, byte_characters, new_words, word_texts

# Words remembered before all are forgotten (about 200 bytes each), and aligned at a time.
MEMORY = 300_000
NEW_WORDS = 10_000


def group_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both kinds, the last token of the first kind in its group.

    ``first`` and ``second`` are the byte offsets at which the tokens end; both cover the
    same bytes without gaps.
    """
    n = len(first)
    # The farthest token of the other kind that overlaps is the one over the token's last byte.
    of_first, of_second = np.searchsorted(second, first), np.searchsorted(first, second)
    over = second[of_first] > first
    pointer = np.concatenate([np.where(over, n + of_first, np.arange(n)), of_second])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return pointer[:n], pointer[n:]
        pointer = farther


def overlaps(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a first and a second token that share bytes, by their places."""
    ends = np.union1d(first, second)
    return np.searchsorted(first, ends), np.searchsorted(second, ends)


def byte_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level BPE file."""
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(path)
    back = {ord(c) if isinstance(c, str) else c: b for b, c in byte_characters().items()}
    return [bytes(back.get(ord(c), 63) for c in own.id_to_token(i) or "")
            for i in range(own.get_vocab_size())]


def piece_tokens(model) -> list[bytes]:
    """The bytes of each id of a sentence piece model."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i)
            else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


class Words(NamedTuple):
    """What is known of some words: counts of tokens, groups and links, whether both kinds
    spell the word, the written groups, and linked ids as first << 32 | second."""

    counts: np.ndarray
    groups: list[bytes]
    links: np.ndarray
    n_links: np.ndarray


class Aligner:
    """Aligns words of a byte-level BPE file and a sentence piece model."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        self._bytes = WordEncoder(byte_file, plain=True)
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self._spelled = [byte_tokens(byte_file), piece_tokens(self._pieces)]
        self._lengths = [np.array([len(t) for t in s], np.int64) for s in self._spelled]
        self._names = [str(i) for i in range(max(map(len, self._spelled)))]
        self.forget()

    def forget(self) -> None:
        self.table, self.links = KeyTable(), Lists(np.int64)
        self.counts, self.groups = Lists(np.int32), []

    def align(self, words: list[str]) -> Words:
        """Align words that begin with a space."""
        a_ids, a_len = self._bytes.learn(words)
        found = self._pieces.encode([w[1:] for w in words], num_threads=1)
        space = [self._pieces.piece_to_id("▁")]  # is added to a text, but not to an empty one
        found = [x or space for x in found]
        b_ids = np.array([i for x in found for i in x], np.int64)
        b_len = np.array([len(x) for x in found], np.int64)
        a_list, b_list = a_ids.tolist(), b_ids.tolist()
        a_at, b_at = np.r_[0, np.cumsum(a_len)], np.r_[0, np.cumsum(b_len)]
        a_text, b_text = self._spelled
        good = np.array([
            b"".join([a_text[i] for i in a_list[p:q]]) == (own := w.encode())
            == b"".join([b_text[i] for i in b_list[r:s]])
            for w, p, q, r, s in zip(words, a_at.tolist(), a_at[1:].tolist(), b_at.tolist(),
                                     b_at[1:].tolist())], bool)
        groups = [b""] * len(words)
        counts = np.zeros((len(words), 5), np.int64)
        counts[:, 4] = ~good
        keep_a, keep_b = np.repeat(good, a_len), np.repeat(good, b_len)
        a_ids, b_ids = a_ids[keep_a].astype(np.int64), b_ids[keep_b]
        a_word = np.repeat(np.arange(len(words)), a_len)[keep_a]
        a_end, b_end = np.cumsum(self._lengths[0][a_ids]), np.cumsum(self._lengths[1][b_ids])
        if not len(a_ids):
            return Words(counts, groups, np.zeros(0, np.int64), np.zeros(len(words), np.int64))
        a_group, b_group = group_ends(a_end, b_end)
        last = np.unique(a_group)
        # Groups as slices of both kinds of tokens, which are in the order of their groups.
        a_cut = np.searchsorted(a_group, last, "right").tolist()
        b_cut = np.searchsorted(b_group, last, "right").tolist()
        names = self._names
        a_names, b_names = [names[i] for i in a_ids.tolist()], [names[i] for i in b_ids.tolist()]
        text: dict[int, list[str]] = {}
        a = b = 0
        for word, p, q in zip(a_word[last].tolist(), a_cut, b_cut):
            text.setdefault(word, []).append(f"{','.join(a_names[a:p])}|{','.join(b_names[b:q])};")
            a, b = p, q
        for word, own in text.items():
            groups[word] = "".join(own).encode()
        x, y = overlaps(a_end, b_end)
        counts[:, 0], counts[:, 1] = a_len * good, b_len * good
        counts[:, 2] = np.bincount(a_word[last], minlength=len(words))
        counts[:, 3] = np.bincount(a_word[x], minlength=len(words))
        return Words(counts, groups, a_ids[x] << 32 | b_ids[y], counts[:, 3])

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number under which each word is remembered; new ones are aligned."""
        keys = word_keys(data, starts, ends)
        if self.table.size > MEMORY:
            self.forget()
        numbers = self.table.find(keys)
        own, at = new_words(keys, numbers)
        for k in range(0, len(own), NEW_WORDS):
            some = at[k:k + NEW_WORDS]
            found = self.align(word_texts(data, starts[some], ends[some]))
            self.links.extend(found.links, found.n_links)
            self.counts.extend(found.counts.ravel(), np.full(len(some), 5))
            self.groups += found.groups
        if len(own):
            self.table.add(own)
            left = numbers < 0
            numbers[left] = self.table.find(keys[left])
        return numbers


_aligners: dict[tuple[str, str], Aligner] = {}


def aligned_slices(batches, byte_file: str, piece_file: str, slice_bytes: int = SLICE_BYTES):
    """One row per slice of ``(doc_id, text)`` batches; texts begin with a space or are empty.

    ``keys`` are the pairs of ids linked in the slice and ``held`` their links.  The links of
    its distinct words are ``links`` (places in ``keys``), ``n_links`` for each word.
    ``words`` are the places of each document's words among them, ``n_words`` for each.
    """
    if (byte_file, piece_file) not in _aligners:
        _aligners[byte_file, piece_file] = Aligner(byte_file, piece_file)
    own = _aligners[byte_file, piece_file]
    number = slice_numbers()
    for batch in batches:
        for part in text_slices(batch.column(1), slice_bytes):
            starts, ends, first = spaced_words(part.data, part.offsets)
            numbers = own.numbers(part.data, starts, ends)
            total = np.vstack([np.zeros((1, 5), np.int64), np.cumsum(
                own.counts.take(numbers)[0].reshape(-1, 5), axis=0, dtype=np.int64)])
            n_a, n_b, n_groups, n_links, bad = np.diff(total[first], axis=0).T
            good, n_words = bad == 0, np.diff(first)
            order, groups = numbers.tolist(), own.groups
            digests = [sha256(b"".join([groups[i] for i in order[a:b]])[:-1]).hexdigest()
                       if ok and b > a else ""
                       for a, b, ok in zip(first[:-1].tolist(), first[1:].tolist(), good.tolist())]
            numbers, n_words = numbers[np.repeat(good, n_words)], n_words * good
            distinct, words, times = np.unique(numbers, return_inverse=True, return_counts=True)
            links, own_links = own.links.take(distinct)
            keys, places = np.unique(links, return_inverse=True)
            held = np.bincount(places, np.repeat(times, own_links), len(keys)).astype(np.int64)
            yield one_row(
                slice=next(number), doc_ids=batch.column(0).slice(part.first, part.last - part.first),
                n_a=n_a * good, n_b=n_b * good, n_groups=n_groups * good, all_links=n_links * good,
                digests=pa.array(digests, pa.string()), words=packed(words), n_words=packed(n_words),
                links=packed(places), n_links=packed(own_links), keys=keys, held=held)


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values`` with these lengths."""
    return np.diff(np.r_[0, np.cumsum(values)][np.r_[0, np.cumsum(lengths)]])


def finish_slice(own: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of a slice, given the ``total`` and ``best`` of its pairs."""
    part = {name: own.column(name)[0].values for name in (
        "doc_ids", "n_a", "n_b", "n_groups", "all_links", "digests")}
    value = {name: unpacked(own.column(name)[0]) for name in ("words", "n_words", "links", "n_links")}
    at = found.column("place").to_numpy()  # every pair has a total
    graded = np.zeros((2, len(at)), np.int64)
    graded[0, at] = found.column("best").to_numpy()
    graded[1, at] = found.column("total").to_numpy()
    best, total = (sums(sums(g[value["links"]], value["n_links"])[value["words"]], value["n_words"])
                   for g in graded)
    return pa.table({"doc_id": part["doc_ids"], "n_a": part["n_a"], "n_b": part["n_b"],
                     "n_groups": part["n_groups"], "n_links": part["all_links"], "n_best": best,
                     "count_sum": total, "groups_sha256": part["digests"]})


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align each text's tokens of a byte-level BPE (A, with a space before the text) and of a
    sentence piece model (B, which adds that space itself).

    Returns one row per document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``
    (pairs of an A and a B token that share bytes), ``n_best`` (links between ids that are
    linked as often in the corpus as that B id is with any), ``count_sum`` (over its links,
    how often the two ids are linked in the corpus) and ``groups_sha256`` of the groups'
    ids, written as ``a1,a2|b1;a3|b2``.  Names of special tokens in a text are plain text.
    A null or empty text, or one that either tokenizer does not spell byte by byte, has no
    tokens: zeros and an empty digest.  Null and repeated ids are returned as they are; an
    empty table gives an empty result; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text"))
    slices = written(docs.select("doc_id", text.alias("text")).mapInArrow(
        lambda batches: aligned_slices(batches, byte_file, piece_file),
        f"slice long, doc_ids array<{kind}>, n_a array<long>, n_b array<long>, "
        "n_groups array<long>, all_links array<long>, digests array<string>, words binary, "
        "n_words binary, links binary, n_links binary, keys array<long>, held array<long>"), "aligned")
    pairs = (slices.select(F.explode(F.arrays_zip("keys", "held")).alias("pair"))
             .groupBy(F.col("pair.keys").alias("key")).agg(F.sum("pair.held").alias("total"))
             .withColumn("b", F.col("key").bitwiseAND(0xFFFFFFFF)))
    pairs = written(pairs, "pairs")
    most = pairs.groupBy("b").agg(F.max("total").alias("most"))
    graded = pairs.join(most, "b").select(
        "key", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    return look_up(
        slices.drop("held"), graded, finish_slice,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
        "count_sum long, groups_sha256 string")
