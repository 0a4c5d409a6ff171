"""Similar and equal documents against brute force over all pairs."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tasador.llm import ngram_join
from tasador.llm.components import connected_components, stars_of
from tasador.llm.ngram_join import ngram_sets, similar_documents
from tasador.llm.streaming_dedup import find_copies, fingerprints, remember
from tests.llm.conftest import sentence

SPACE = re.compile(r"[\x20\x09-\x0D]")


def shingles(text, size=5):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def linked(rows):
    """Number of n-grams and smallest id that links reach, per row, from all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            least[g] = min(least.get(g, doc), doc)
    return sorted(((d, len(s), least.get(g)) for (d, _), s, g in zip(rows, sets, group)), key=str)


def near_copies():
    """Groups of edited texts whose similarity lies around the threshold, texts that share a
    long passage, and exact copies."""
    rng = random.Random(11)
    shared, texts = sentence(rng, 30), []
    for _ in range(6):
        base = sentence(rng, 80).split()
        for _ in range(12):
            own = list(base)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(80)] = f"edit{rng.random()}"
            texts.append(" ".join(own))
    texts += [f"{shared} {sentence(rng, rng.randrange(3, 60))}" for _ in range(40)]
    return texts + texts[:5] * 3


@pytest.mark.parametrize("partitions", [1, 5])
def test_similar_documents_equal_all_pairs(spark, partitions):
    rows = list(enumerate(near_copies()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    assert sorted(map(tuple, similar_documents(docs).collect()), key=str) == linked(rows)


def test_similar_documents_equal_all_pairs_over_many_blocks(spark, monkeypatch):
    """With few neighbours compared at first, more links are left for the comparison of whole
    components, here dealt to blocks of a few texts."""
    monkeypatch.setattr(ngram_join, "FIRST_GRAMS", 1)
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 300)
    asked = []
    compare = ngram_join._links_between

    def counted(pairs, *others):
        asked.append(pairs.count())
        return compare(pairs, *others)

    monkeypatch.setattr(ngram_join, "_links_between", counted)
    rows = list(enumerate(near_copies()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(docs).collect()), key=str) == linked(rows)
    assert asked[0] > 0


def test_similar_documents_of_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    got = sorted(map(tuple, similar_documents(odd_docs).collect()), key=str)
    assert got == linked(rows)
    assert similar_documents(no_docs).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("edges", [0, 1, 7, 400])
def test_stars_equal_a_search_from_each_vertex(edges):
    rng = np.random.default_rng(edges)
    a, b = rng.integers(-150, 150, (2, edges))
    near = {}
    for x, y in zip(a.tolist(), b.tolist()):
        near.setdefault(x, set()).add(y)
        near.setdefault(y, set()).add(x)
    expected = {}
    for vertex in sorted(near):
        todo = [vertex]
        while todo:
            if (v := todo.pop()) not in expected:
                expected[v] = vertex
                todo += near[v]
    vertices, least = stars_of(a, b)
    assert dict(zip(vertices.tolist(), least.tolist())) == expected


def copies(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), doc is None, doc))
    return sorted(((doc, min(g)[2], len(g), doc == min(g)[2],
                    hashlib.sha256(plain.encode()).hexdigest())
                   for doc, text in rows for plain in [SPACE.sub("", text or "")]
                   for g in [groups[plain]]), key=str)


@pytest.mark.parametrize("digits", [64, 1])
def test_copies_equal_a_dictionary_of_texts(odd_docs, digits):
    """With one hexadecimal digit most digests clash; full texts must still decide."""
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    got = sorted(map(tuple, find_copies(odd_docs, digits, files_per_batch=1).collect()), key=str)
    assert got == copies(rows)


@pytest.mark.parametrize("digits", [64, 1])
def test_one_of_repeated_rows_is_kept(spark, digits):
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (2, "ab"), (3, "c"), (3, "c"), (4, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = find_copies(docs, digits).where("kept").collect()
    assert sorted((r.doc_id, r.group_size) for r in got) == [(1, 4), (3, 2), (4, 1)]


def test_no_copies_in_an_empty_table(no_docs):
    assert find_copies(no_docs).count() == 0


def test_state_goes_on_with_later_documents(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    for day, rows in enumerate(([(1, "a b"), (2, "c")], [(3, "a  b"), (4, "d")])):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        prints = fingerprints(docs)
        prints.write.mode("append").parquet(source)
        stream = spark.readStream.schema(prints.schema).parquet(source)
        seen = {-r.best.minus_id: r.seen for r in remember(stream, state).collect()}
        assert seen == ({1: 1, 2: 1} if day == 0 else {3: 2, 2: 1, 4: 1})


def test_reading_ngrams_takes_little_memory_however_much_text_a_batch_has():
    texts = pa.array([" ".join(f"word{i * k % 997}" for i in range(2_000)) for k in range(1, 301)])
    for _ in ngram_sets(texts[:1], 5):  # tables that every process keeps
        pass
    tracemalloc.start()
    for _ in ngram_sets(texts, 5):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 << 20
