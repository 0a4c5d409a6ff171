"""Whole columns of text as NumPy arrays: words, their hashes and their documents.

Python tasks get Arrow batches.  The functions here cut a batch into slices of about a
quarter megabyte of text (a longer text is a slice of its own) and find the words of all texts of
a slice at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Arrays of 8 bytes a character are made of each slice, several at a time, and a Python process
# keeps that memory from then on.
SLICE_BYTES = 1 << 18

# Separators of words: space and the control characters 9 to 13.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True

# ASCII characters that a tokenizer may join to a space after them.
_BEFORE_NO_WORD = np.zeros(256, bool)
_BEFORE_NO_WORD[[32, *range(9, 14), *range(28, 32)]] = True
LONG_WORD = 128
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in ",.;:!?"]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 3
_WORD = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES * 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _WORD, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Slice(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a batch; text i of the slice is
    ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Slices of a string column in UTF-8; null texts are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield Slice(first, last, data[ends[first]:ends[last]],
                    ends[first:last + 1] - ends[first])
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, ...]:
    """Starts and ends of the words, and the index of each text's first word (n + 1
    values).  A word never crosses from one text into the next."""
    inside = ~separators[data]
    before = np.zeros(len(data), bool)
    after = np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    before[cuts], after[cuts - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, wherever the word stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def spaced_words(data: np.ndarray, offsets: np.ndarray,
                 letter_runs: bool = False) -> tuple[np.ndarray, ...]:
    """Starts and ends of words that begin with the space before them, and the index of each
    text's first word (n + 1 values).

    A word ends before a space that follows a character other than white space (of any kind
    that Unicode knows) and at the end of its text, so together the words are the texts.
    With ``letter_runs`` words also end between an ASCII letter and one of ``,.;:!?``, and
    between a single line break and a letter.
    """
    at = np.flatnonzero(data == 32)
    at = at[at > 0]
    before = data[at - 1]
    cut = ~_BEFORE_NO_WORD[before]
    wide = np.flatnonzero(before >= 128)
    two, three = data[at[wide] - 2], data[at[wide] - 3]
    cut[wide] = ~((two == 0xC2) & ((before[wide] == 0x85) | (before[wide] == 0xA0))
                  | (three >= 0xE1) & (three <= 0xE3)
                  & ((two == 0x80) | (two == 0x81) | (two == 0x9A)))
    begins = np.zeros(len(data) + 1, bool)
    begins[at[cut]] = True
    begins[offsets] = True
    if letter_runs and len(data) > 2:
        letter = _LETTER[data]
        begins[1:-1] |= letter[:-1] & _MARKS[data[1:]]
        lines = letter[2:] & (data[1:-1] == 10)
        lines &= ~_BEFORE_NO_WORD[data[:-2]] & (data[:-2] < 128)
        begins[2:-1] |= lines
    starts = np.flatnonzero(begins[:-1])
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A key of each word's bytes that is never 0.  Long words, in which a text could be built
    to collide, are hashed by BLAKE2."""
    keys = word_hashes(data, starts, ends)
    for k in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        own = blake2b(data[starts[k]:ends[k]].tobytes(), digest_size=8).digest()
        keys[k] = int.from_bytes(own, "little")
    keys[keys == 0] = 1
    return keys


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; ``len(words) - size + 1`` values."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mix(total)
