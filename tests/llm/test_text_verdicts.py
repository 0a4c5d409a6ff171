"""Text statistics and licence notices against plain Python, language and quality models by
their accuracy on held-out rows, and mixtures by their totals."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from tasador.llm import jobs, language_spans
from tasador.llm.language_spans import (LanguageModel, best_path, fit_languages, in_a_language,
                                        label_languages)
from tasador.llm.license_scan import evaluate, scan_licenses, to_postfix
from tasador.llm.soft_mixing import domain_totals, mix_to_targets
from tasador.llm.target_quality import fit_ratios, judge_quality


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)} \
        if len(runs) < 500 else None
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), None if again is None else len(again)]


def test_statistics_equal_plain_python(odd_docs, no_docs):
    ratios = np.zeros(1 << 14, np.int64)
    rows = odd_docs.select("doc_id", "text").collect()
    got = judge_quality(odd_docs, ratios, -1.0).collect()
    for row, doc in zip(got, rows, strict=True):
        want = statistics(doc.text)
        own = [row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words]
        assert row.doc_id == doc.doc_id and own[:4] == want[:4]
        assert want[4] in (None, own[4])
        assert row.base_failed == (own[0] < 50 or 100 * own[4] > 50 * own[0]) != row.kept
    assert judge_quality(no_docs, ratios, -1.0).count() == 0


def test_quality_of_labelled_documents(spark, sf_mid):
    got = jobs.quality_verdicts(spark, sf_mid).join(
        spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("not base_failed").collect()
    right = [r.kept == (r.quality == 1) for r in got]
    assert len(right) > 100 and np.mean(right) > 0.99


def test_ratios_without_trusted_documents(odd_docs):
    assert len(fit_ratios(odd_docs, odd_docs.where("false"))) == 1 << 14


NOTICES = [  # made-up texts with places, first and last word, base labels, labels and score
    ("All rights reserved. (all RIGHTS, reserved)", 2, 0, 3, "reserved", "reserved", 1.0),
    ("x CC BY-NC 4.0 and cc-by", 2, 1, 7, "cc-by", "cc-by,cc-by-nc", 0.8),
    ("é general public license, general public license", 2, 1, 4, "gpl", "gpl", 0.6),
    ("generals public license", 0, None, None, "", "", 0.0),
    ("// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND ISC */", 0, None, None, "",
     "gpl-2.0-only,isc,mit", 0.1),
    ("SPDX-License-Identifier: MIT AND OR", 0, None, None, "", "", 0.0),
    (None, 0, None, None, "", "", 0.0), ("", 0, None, None, "", "", 0.0),
]


def test_licence_notices(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, n[0], "l") for i, n in enumerate(NOTICES)],
                                 "doc_id long, text string, labels string")
    for row in scan_licenses(docs).collect():
        assert tuple(row)[2:] == NOTICES[row.doc_id][1:]
    assert scan_licenses(odd_docs).count() == odd_docs.count()
    assert scan_licenses(no_docs).count() == 0


@pytest.mark.parametrize("text, postfix", [
    ("MIT", "mit"), ("a OR b AND c", "a b c and or"), ("(a OR b) AND c", "a b or c and"),
    ("a WITH x AND b", "a x with b and"), ("a OR b OR c", "a b or c or"), ("a and", None),
    ("(a", None), ("", None), ("a b", "a"), ("a )", "a"), ("or a", None),
])
def test_expressions(text, postfix):
    assert to_postfix(text) == (postfix.split() if postfix else None)


def test_choice_and_combination():
    assert evaluate(to_postfix("MIT OR AGPL-3.0"))[1] == 0.1
    assert evaluate(to_postfix("MIT AND AGPL-3.0")) == ({"mit", "agpl-3.0"}, 0.7)


def test_path_is_the_best_of_all():
    from itertools import product

    rng = np.random.default_rng(2)
    for _ in range(60):
        scores = rng.normal(size=(6, 3)).round(2)
        value = lambda p: sum(scores[i, x] for i, x in enumerate(p)) - 1.5 * sum(
            a != b for a, b in zip(p, p[1:]))
        best = max(map(value, product(range(3), repeat=6)))
        assert value(best_path(scores, 1.5).tolist()) == pytest.approx(best)


def test_path_can_leave_out_the_label_that_is_best_overall():
    scores = np.zeros((20, 3))
    # Two labels gain 10 in one half and lose as much in the other; a change costs 12.
    scores[:, 0] = 0.001
    scores[:10, 1:], scores[10:, 1:] = [1, -1], [-1, 1]
    assert best_path(scores, 12.0).tolist() == [1] * 10 + [2] * 10


def test_language_of_held_out_documents(spark, sf_mid, odd_docs, no_docs):
    got = jobs.language_predictions(spark, sf_mid).join(
        spark.read.parquet(f"{sf_mid}/documents.parquet"), "doc_id").where("held_out").collect()
    assert len(got) > 200 and np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    model = fit_languages(spark.read.parquet(f"{sf_mid}/documents.parquet"))
    rows = label_languages(odd_docs, model).collect()
    docs = odd_docs.select("doc_id", "text").collect()
    for row, doc in zip(rows, docs, strict=True):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, doc.text or "")))
    assert label_languages(no_docs, model).count() == 0
    assert {r.lang_pred for r in label_languages(odd_docs, fit_languages(
        no_docs.selectExpr("text", "text as lang"))).collect()} == {"und"}


def test_spans_of_a_mixed_text(spark):
    english, greek = "the quick brown fox runs over the hill ", "η γρήγορη αλεπού τρέχει στο λόφο "
    model = fit_languages(spark.createDataFrame([(english * 9, "en"), (greek * 9, "el")],
                                                "text string, lang string"))
    docs = spark.createDataFrame([(1, english * 3 + greek * 2)], "doc_id long, text string")
    spans = label_languages(docs, model).first().spans
    assert [s.lang for s in spans] == ["en", "el"] and spans[1].start == 3 * len(english)


def test_mixture_reaches_its_targets(spark, sf_mid, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = jobs.labelled_domains(spark, sf_mid)
    got = mix_to_targets(docs, labels, {"good": 0.7, "poor": 0.2, "toxic": 0.1}, most=3.0).collect()
    assert len(got) == docs.count() and all(0 <= r.rate <= 3 for r in got)
    assert all(abs(r.copies - r.rate) < 1 for r in got)
    tokens = np.array([r.domains for r in got]) * [[r.n_tokens * r.rate] for r in got]
    assert tokens.sum(axis=0) / tokens.sum() == pytest.approx([0.7, 0.2, 0.1], abs=0.01)
    even = mix_to_targets(odd_docs, labels.where("false"), {"good": 1, "poor": 1}).collect()
    assert len(even) == odd_docs.count() and {tuple(r.domains) for r in even} == {(0.5, 0.5)}
    assert mix_to_targets(no_docs, labels, {"good": 1, "poor": 1}).count() == 0


def test_limits_that_cannot_be_met_are_approached_and_reported(spark, sf_mid):
    got = jobs.mixture_rates(spark, sf_mid).collect()
    tokens = np.array([[r.n_tokens] for r in got]) * [r.domains for r in got]
    rates, held = np.array([r.rate for r in got]), tokens.sum(axis=0)
    wanted = domain_totals(held, np.array([0.97, 0.02, 0.01]), np.array([False, True, True]))
    reached = rates @ tokens
    assert got[0].reached == pytest.approx(reached / reached.sum(), abs=1e-6)
    plain = np.ones(len(got))  # the same problem, solved by many short steps in one place
    shares, size = np.array([r.domains for r in got]), np.linalg.norm(tokens.T @ [
        r.domains for r in got], 2)
    for _ in range(2000):
        plain = np.clip(plain + shares @ (wanted - plain @ tokens) / size, 0, 1)
    least = np.linalg.norm(wanted - plain @ tokens)
    assert least > 0.01 * held.sum()
    assert np.linalg.norm(wanted - reached) < least + 0.0011 * held.sum()


@pytest.mark.parametrize("poor, toxic, labels", [(60, 0, "true"), (60, 1, "true"), (3, 1, "true"),
                                                 (3, 0, "quality = 1"), (60, 9, "false")])
def test_scarce_unwanted_documents_leave_good_ones_whole(spark, tmp_path, poor, toxic, labels):
    kinds = ["good"] * 600 + ["poor"] * poor + ["toxic"] * toxic  # made-up texts of own words
    rows = [(i, " ".join(f"{kind}{(i * 7 + k * k) % 50}" for k in range(40)),
             int(kind == "good"), int(kind == "toxic")) for i, kind in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs.where(labels).drop("text").write.parquet(str(tmp_path / "labels.parquet"))
    kept = [r.doc_id for r in jobs.mix_domains(spark, docs, str(tmp_path)).collect()]
    assert sum(i < 600 for i in kept) > 590
    if labels != "true" or poor == 3:
        assert len(kept) > len(kinds) - 5
    else:
        assert len(kept) < 600 + 30


def test_language_filter_searches_the_words_of_each_text(monkeypatch):
    texts = ["casa grande", None, "12 %", "house"]
    batch = pa.record_batch([pa.array(texts), pa.array([1, 2, 3, 4])], ["text", "doc_id"])

    class Docs:
        schema = batch.schema

        def mapInArrow(self, keep, schema):
            return pa.Table.from_batches(keep([batch]))

    searched = []
    monkeypatch.setattr(language_spans, "best_path",
                        lambda words, switch: searched.append(len(words)) or best_path(words, switch))
    model = LanguageModel(["en", "es"], np.zeros((1 << language_spans.BUCKET_BITS, 2), np.float32),
                          np.ones((len(language_spans.SCRIPT_NAMES), 2), bool))
    assert in_a_language(Docs(), model).to_pydict() == {"text": ["casa grande", "house"],
                                                        "doc_id": [1, 4]}
    assert searched == [2, 1]
