"""Text scores against plain counts, and on texts that the model has not seen."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tasador.llm.class_model import score_texts

KINDS = ["a the one this my".split(), [f"thing{i}" for i in range(40)], [f"does{i}" for i in range(40)]]


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def check_counts(docs, rows) -> None:
    """Compare what counts of single words give."""
    texts = {r.doc_id: tokens(r.text) for r in docs}
    count = Counter(t for r in docs if r.training for t in texts[r.doc_id])
    n, v = sum(count.values()), len(count)
    for r in rows:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in count for t in own), n)
        assert r.base_score == pytest.approx(
            sum(math.log10((count[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own))


def test_classes_foresee_new_texts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(KINDS[k % 3]) for k in range(30)), i % 10 > 0) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(4)
    got = score_texts(docs, F.col("training")).collect()
    check_counts(docs.collect(), got)
    new = [r for r in got if not r.training]
    # Knowing the kind of a word saves the choice among the other two.
    assert sum(r.score - r.base_score for r in new) / sum(r.n_tokens for r in new) > 0.3


def test_odd_texts(spark, odd_texts, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, t, i % 2 > 0) for i, t in enumerate(odd_texts)],
                                 "doc_id long, text string, training boolean").repartition(3)
    got = score_texts(docs, F.col("training")).collect()
    check_counts(docs.collect(), got)
    assert all(math.isfinite(r.score) and r.score <= 0 for r in got)
    assert score_texts(odd_docs, F.col("n") == 0).count() == odd_docs.count()
    assert score_texts(no_docs, F.lit(True)).count() == 0
    assert {r.score for r in score_texts(docs, F.lit(None).cast("boolean")).collect()} == {0.0}
