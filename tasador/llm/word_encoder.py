"""Token ids of whole texts, encoded word by word with a memory of earlier words.

Tokenizers that start a new piece at every space give a word the same ids wherever it
stands.  So each distinct word is encoded once and its ids are copied from then on; the
result equals encoding the text in one call.

A word here begins with the space before it.  It ends before the next space that follows a
character other than white space, so runs of white space are never cut.  All steps work on
arrays; Python code runs for new words only.
"""

from __future__ import annotations

import os
import re
from itertools import pairwise

import numpy as np

from tasador.llm.text_arrays import spaced_words, text_slices, word_keys

# Words remembered before all are forgotten (about 50 bytes each).
MEMORY = 1_300_000
# A character that closes each word when many are encoded in one call.
MARK = "\x01"
# Words of Latin letters alone: every tokenizer here takes one for a single unit.
_LETTERS = re.compile(" [A-Za-zÀ-ÖØ-öø-į]+").fullmatch


class KeyTable:
    """Numbers 64-bit keys in the order in which they are added.

    An open hash table in two arrays, which takes 12 bytes a slot.
    """

    def __init__(self, bits: int = 16):
        self._keys = np.zeros(1 << bits, np.uint64)
        self._numbers = np.zeros(1 << bits, np.int32)
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for unknown ones.  A key is never 0."""
        last = np.uint64(len(self._keys) - 1)
        found = np.full(len(keys), -1, np.int64)
        left, at = np.arange(len(keys)), keys & last
        while len(left):
            held = self._keys[at]
            hit = held == keys[left]
            found[left[hit]] = self._numbers[at[hit]]
            on = ~hit & (held != 0)
            left, at = left[on], (at[on] + np.uint64(1)) & last
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number new keys, of which none may be known or repeated."""
        if 3 * (self.size + len(keys)) > 2 * len(self._keys):
            used = self._keys != 0
            old, numbers = self._keys[used], self._numbers[used]
            slots = 1 << (3 * (self.size + len(keys)) // 2).bit_length()
            self._keys, self._numbers = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
            self._put(old, numbers)
        self._put(keys, np.arange(self.size, self.size + len(keys), dtype=np.int32))
        self.size += len(keys)

    def _put(self, keys, numbers):
        last = np.uint64(len(self._keys) - 1)
        at = keys & last
        while len(keys):
            free = self._keys[at] == 0
            self._keys[at[free]] = keys[free]  # of several for one slot, one gets it
            put = self._keys[at] == keys
            self._numbers[at[put]] = numbers[put]
            keys, numbers, at = keys[~put], numbers[~put], (at[~put] + np.uint64(1)) & last


class Lists:
    """Many short lists of numbers, end to end."""

    def __init__(self, kind):
        self._values, self._ends, self._n = np.zeros(1024, kind), np.zeros(1024, np.int64), 0

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        first = self._ends[self._n]
        size, n = first + len(values), self._n + len(lengths)
        if size > len(self._values):
            self._values = np.resize(self._values, int(1.5 * size))
        if n >= len(self._ends):
            self._ends = np.resize(self._ends, int(1.5 * n) + 1)
        self._values[first:size] = values
        self._ends[self._n + 1:n + 1] = first + np.cumsum(lengths)
        self._n = n

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists with these numbers, end to end, and their lengths."""
        starts = self._ends[numbers]
        lengths = self._ends[numbers + 1] - starts
        total = np.cumsum(lengths)
        at = np.repeat(starts - total + lengths, lengths)
        at += np.arange(len(at))
        return self._values[at], lengths


def new_words(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys that have no number yet, and where each stands first."""
    left = np.flatnonzero(numbers < 0)
    own, first = np.unique(keys[left], return_index=True)
    return own, left[first]


def word_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The words as strings."""
    raw = data.tobytes()
    return [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]


def byte_characters() -> dict[int, str]:
    """The character by which vocabularies of byte-level BPE write each byte: itself if it is
    visible in Latin-1, else the next one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + hidden.index(b) if b in hidden else b) for b in range(256)}


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file whose pieces never span a space that
    follows another character, such as byte-level and word-end BPE.

    Names of special tokens in a text get the special id, as the tokenizer does by default;
    with ``plain`` they are ordinary text.
    """

    def __init__(self, path: str, memory: int = MEMORY, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        self._mark = self._run([" " + MARK])[0].ids
        self._characters = byte_characters()
        self._memory = memory
        self._forget()

    def _forget(self):
        self._table, self._ids = KeyTable(), Lists(np.uint32)

    def _run(self, parts):
        return self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)

    def learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word for itself, in a row, and their numbers.  Words of letters go
        straight to the merges of the vocabulary: they need no search for units, which takes
        half of the tokenizer's time."""
        simple = np.array([_LETTERS(w) is not None for w in words], bool)
        model, table = self._tokenizer.model, self._characters
        letters = [w for w, own in zip(words, simple.tolist()) if own]
        rest = [w for w, own in zip(words, simple.tolist()) if not own]
        if model.end_of_word_suffix:  # this kind has lower-case words without their spaces
            letters = [w[1:].lower() for w in letters]
        found = [[t.id for t in model.tokenize(w.encode().decode("latin-1").translate(table))]
                 for w in letters]
        ids = np.array([i for x in found for i in x], np.uint32)
        lens = np.array([len(x) for x in found], np.int64)
        if not rest:
            return ids, lens
        other, sizes = self._ids_of(rest)
        both = Lists(np.uint32)
        both.extend(ids, lens)
        both.extend(other, sizes)
        order = np.empty(len(words), np.int64)
        order[simple], order[~simple] = np.arange(len(letters)), np.arange(len(letters), len(words))
        return both.take(order)

    def _ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``learn``, for any words.

        Words are joined, each closed by a marked word, because a call costs more than a
        short word.  Only one that starts with a space can follow a mark: the apostrophe of
        "'tis" would form a piece with it.  So any other starts a new part.  If a word has the
        mark itself, all are encoded one by one.
        """
        mark = self._mark
        cuts = sorted({*range(0, len(words), 50), len(words),
                       *[k for k, t in enumerate(words) if t[0] != " "]})
        parts = ["".join([f"{t} {MARK}" for t in words[a:b]]) for a, b in pairwise(cuts)]
        ids = np.array([i for e in self._run(parts) for i in e.ids], np.uint32)
        ends = np.flatnonzero(ids == mark[-1]) + 1
        if len(ends) != len(words):
            found = [e.ids for e in self._run(words)]
            return np.array([i for x in found for i in x], np.uint32), np.array(
                [len(x) for x in found], np.int64)
        lens = np.diff(np.r_[0, ends]) - len(mark)
        keep = np.ones(len(ids), bool)
        for k in range(1, len(mark) + 1):
            keep[ends - k] = False
        return ids[keep], lens

    def encode(self, data: np.ndarray, offsets: np.ndarray,
               end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice in a row, each closed by ``end_id``, and the number
        of ids of each text with that id."""
        starts, ends, first = spaced_words(data, offsets, letter_runs=True)
        keys = word_keys(data, starts, ends)
        if self._table.size > self._memory:
            self._forget()
        numbers = self._table.find(keys)
        own, at = new_words(keys, numbers)
        if len(own):
            self._ids.extend(*self.learn(word_texts(data, starts[at], ends[at])))
            self._table.add(own)
            left = numbers < 0
            numbers[left] = self._table.find(keys[left])
        ids, lens = self._ids.take(numbers)
        ends = np.r_[0, np.cumsum(lens)][first[1:]]
        return np.insert(ids, ends, np.uint32(end_id)), np.diff(np.r_[0, ends]) + 1


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder of a tokenizer file; later tasks find its memory filled."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encoded_slices(batches, path: str, end_id: int):
    """``(keys, ids, lengths)`` for runs of rows of ``(key, text)`` batches."""
    own = encoder(path)
    for batch in batches:
        for part in text_slices(batch.column(1)):
            yield (batch.column(0).slice(part.first, part.last - part.first),
                   *own.encode(part.data, part.offsets, end_id))
