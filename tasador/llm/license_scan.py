"""Licence notices in texts, and what they allow.

One Aho-Corasick automaton finds notice phrases in the words of a text and identifier tags
in its lines.  The expression behind a tag (``MIT OR (GPL-2.0-only WITH x AND BSD-3-Clause)``)
is put in reverse Polish order by a shunting yard and evaluated: a choice is as free as its
freest side, a combination as strict as its strictest.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl",
                "all rights reserved": "reserved"}
# Further notice phrases.
PHRASES = {
    "mit license": "mit", "permission is hereby granted free of charge": "mit",
    "apache license": "apache-2.0", "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl", "lesser general public license": "lgpl",
    "affero general public license": "agpl", "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd", "public domain": "public-domain",
    "this is free and unencumbered software": "unlicense",
}
TAG = "spdx license identifier"

# How much a label restricts use, from 0 (free) to 1 (reserved).  A label takes the value of
# the longest entry it begins with.
STRICTNESS = {
    "public-domain": 0.0, "unlicense": 0.0, "cc0": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1,
    "apache": 0.1, "cc-by": 0.2, "cc-by-sa": 0.4, "mpl": 0.4, "lgpl": 0.5, "gpl": 0.6,
    "agpl": 0.7, "cc-by-nd": 0.7, "cc-by-nc": 0.8, "reserved": 1.0,
}
UNKNOWN = 0.5

_TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_RANK = {"or": 1, "and": 2, "with": 3}
# Lower-case words of ASCII letters, digits and all characters beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b > 127
                    else 32 for b in range(256))


def strictness(label: str) -> float:
    """How much a licence label restricts use."""
    fits = [k for k in STRICTNESS if label == k or label.startswith((k + "-", k + "."))]
    return STRICTNESS[max(fits, key=len)] if fits else UNKNOWN


def to_postfix(expression: str) -> list[str] | None:
    """The expression in reverse Polish order, or None if it is not well formed.  It ends
    before the first word that can't follow, such as a comment's text."""
    out, waiting, operand, depth = [], [], True, 0
    for token in _TOKEN.findall(expression):
        name = token.lower()
        if operand:
            if name == "(":
                waiting.append(name)
                depth += 1
            elif name in _RANK or name == ")":
                return None
            else:
                out.append(name)
                operand = False
        elif name in _RANK:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[name]:
                out.append(waiting.pop())
            waiting.append(name)
            operand = True
        elif name == ")" and depth:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
            depth -= 1
        else:
            break
    if operand or depth:
        return None
    return out + waiting[::-1]


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """The licences of an expression and how much it restricts use as a whole."""
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in _RANK:
            stack.append(({token}, strictness(token)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "with":  # an exception loosens the licence it is added to
            stack.append((left, max(0.0, a - 0.1)))
        else:
            stack.append((left | right, min(a, b) if token == "or" else max(a, b)))
    return stack[0]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Notices of every text: ``doc_id``, ``n_words``, ``n_base`` (places of the base
    phrases), ``first_word`` and ``last_word`` (where the first and last of them start),
    ``base_labels``, ``labels`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case; a
    phrase may begin inside another.  ``labels`` also has those of the other phrases and of
    tagged expressions; a malformed expression adds none.  ``score`` is the strictest notice
    of the text, 0 without any.  A null or empty text has no words.  Null and repeated ids
    are returned as they are; an empty table gives an empty result; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches):
        import ahocorasick

        finder = ahocorasick.Automaton()
        for phrase in [*BASE_PHRASES, *PHRASES, TAG]:
            finder.add_word(f" {phrase} ", phrase)
        finder.make_automaton()

        def read(text: str | None) -> tuple:
            words = (text or "").encode().translate(_WORD_BYTES).split()
            line = f" {b' '.join(words).decode('latin-1')} "
            places, base, phrased, tagged = [], set(), set(), False
            labels, score, at, seen = set(), 0.0, 0, 0
            for end, phrase in finder.iter(line):
                if phrase in BASE_PHRASES:
                    places.append((end - len(phrase) - 1, phrase))
                    base.add(BASE_PHRASES[phrase])
                elif phrase == TAG:
                    tagged = True
                else:
                    phrased.add(PHRASES[phrase])
            starts = []
            for begin, _ in sorted(places):  # counts the spaces before each place once
                seen += line.count(" ", at, begin)
                at = begin
                starts.append(seen)
            if tagged:
                for expression in _TAG_LINE.findall(text):
                    if postfix := to_postfix(expression):
                        found, strict = evaluate(postfix)
                        labels |= found
                        score = max(score, strict)
            score = max([score, *map(strictness, base | phrased)])
            return (len(words), len(starts), starts[0] if starts else None,
                    starts[-1] if starts else None, ",".join(sorted(base)),
                    ",".join(sorted(base | phrased | labels)), score)

        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            rows = [read(x.as_py()) for x in batch.column(1)]
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.record_batch(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                 "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
