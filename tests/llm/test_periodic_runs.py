"""Runs of repeated words against a search of all periods and starts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tasador.llm.periodic_runs import collapse_runs, find_runs, sorted_suffixes


def all_runs(words: list, least: int) -> list[tuple]:
    """Try every period and take maximal stretches whose smallest period it is."""
    found = []
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(least, 2 * period) and not any(
                    words[i:i + length - p] == words[i + p:i + length] for p in range(1, period)):
                found.append((i, length, period))
            i = max(j, i + 1) if j == i else j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 5, 12])
def test_equals_search_of_all_periods(least):
    rng = random.Random(least)
    for case in range(300):
        words = [rng.randrange(rng.choice([1, 2, 2, 3, 8])) for _ in range(rng.randrange(70))]
        if case % 3 == 0:
            words += words[-rng.randrange(1, 9):] * rng.randrange(1, 9)
        assert list(map(tuple, find_runs(np.array(words, np.int64), least).tolist())) == all_runs(
            words, least)


def test_suffixes_are_sorted():
    words = np.array([2, 1, 2, 1, 2, 3, 1])
    order, common = sorted_suffixes(words)
    suffixes = [words[i:].tolist() for i in order]
    assert suffixes == sorted(suffixes)
    assert common.tolist() == [
        next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        for a, b in zip(suffixes, suffixes[1:])]


def test_collapses_texts(spark, odd_docs, no_docs):
    phrase = "we sell houses in town . "
    texts = {1: "now " + phrase * 40 + "end", 2: None, 3: "", 4: "no\nno " * 6, 5: "a b c d e f a b c d e f",
             6: "a b c d e a b c d e", 7: "x " * 30_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert got[1].collapsed == "now " + phrase + "end"
    assert [tuple(r) for r in got[1].runs] == [(1, 240, 6)]
    assert (got[2].runs, got[2].collapsed, got[3].collapsed) == ([], "", "")
    assert (got[4].collapsed, got[5].collapsed) == ("no", "a b c d e f")
    assert (got[6].collapsed, got[7].collapsed) == (texts[6], "x")
    assert collapse_runs(odd_docs).count() == odd_docs.count()
    assert collapse_runs(no_docs).count() == 0
