"""Shards by counts, URL verdicts by hand-worked addresses and held-out words."""

from __future__ import annotations

from collections import Counter

import pytest

from tasador.llm.mixture_shards import interleave_sources
from tasador.llm.url_classifier import fit_url_classifier, judge_urls, labelled_urls


def test_shards_match_the_mixture(spark):
    rows = spark.range(1000).selectExpr(
        "id as doc_id", "case when id % 3 = 0 then 'hot' when id % 50 = 1 then null "
        "else concat('s', id % 7) end as source", "id * 2 as place", "'x' as bucket")
    got = interleave_sources(rows, 8, seed=5).collect()
    assert sorted(r.doc_id for r in got) == list(range(1000))
    assert all(r.place == 2 * r.doc_id for r in got)
    shards = Counter(r.shard for r in got)
    assert set(shards) == set(range(8)) and max(shards.values()) - min(shards.values()) <= 1
    for s in shards:
        assert sorted(r.slot for r in got if r.shard == s) == list(range(shards[s]))
    whole, cells = Counter(r.source for r in got), Counter((r.shard, r.source) for r in got)
    for source, n in whole.items():
        assert all(abs(cells[s, source] - n / 8) <= 2 for s in shards)
    again = {r.doc_id: (r.shard, r.slot) for r in interleave_sources(rows.repartition(5), 8, seed=5).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in got}


def test_shards_of_odd_rows(odd_docs, no_docs):
    assert interleave_sources(odd_docs, 4).count() == odd_docs.count()
    assert interleave_sources(no_docs, 4).count() == 0
    one = interleave_sources(odd_docs.limit(1), 4).first()
    assert (one.shard, one.slot) == (0, 0)


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_classifier(labelled_urls(spark))


def test_rules_and_parts_of_urls(spark, model):
    # Made-up addresses with the host, path and rule that they should give.
    cases = [
        ("https://A.Example.ORG/es/x?q#f", "a.example.org", "/es/x", "example.org/es/"),
        ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/"),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/"),
        ("http://x.com/fr/", "x.com", "/fr/", "com/fr/"), ("http://x.com/fr", "x.com", "/fr", None),
        ("http://x.com/de/1", "x.com", "/de/1", "com/de/"), ("http://x.org", "x.org", "", None),
        ("http://xorg/", "xorg", "/", None), ("x.org/", "", "", None), (None, "", "", None),
        ("a://b://c/d", "b:", "//c/d", None), ("http://x.com?u=/fr/", "x.com", "", None),
        ("", "", "", None), ("http://x.com/a\nb", "x.com", "/a\nb", None),
    ]
    pages = spark.createDataFrame([(i, c[0], "f") for i, c in enumerate(cases)],
                                  "page_id long, url string, features string")
    got = judge_urls(pages, model).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [c[1:] for c in cases]
    assert {r.verdict for r in got if r.rule in ("org/", "com/fr/")} == {"allow"}
    assert {r.verdict for r in got if r.rule and r.rule not in ("org/", "com/fr/")} == {"block"}
    assert judge_urls(pages.where("page_id < 0"), model).count() == 0


def test_classifier_on_unseen_hosts(spark, model):
    # Made-up hosts that are not in the training table.
    bad = ["mega-casino", "best-pills", "free-casino-bets", "adult-cams", "spam-pills"]
    good = ["therbook", "mountains", "city-library", "gardening", "thstation"]
    pages = spark.createDataFrame(
        [(i, f"https://www.{h}.example.net/en/{i}") for i, h in enumerate(bad + good)],
        "page_id long, url string")
    got = [r.verdict for r in judge_urls(pages, model).orderBy("page_id").collect()]
    assert got == ["block"] * len(bad) + ["allow"] * len(good)
