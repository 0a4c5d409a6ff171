"""All stages of the corpus pipeline over a small table with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import sentence


def test_from_documents_to_sequences(spark, tokenizer_dir, tmp_path):
    rng = random.Random(4)
    plain = {i: sentence(rng, 60) for i in range(1, 30)}
    near = plain[1] + " almost"
    rows = [*plain.items(), (40, plain[2]), (41, near), (3, plain[3]), (50, None), (51, ""),
            (52, " \n"), (53, "12 % 34")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(1, 20)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    held = {}
    for r in got:
        held[r.doc_id] = held.get(r.doc_id, 0) + r.length
        assert len(r.ids) == 4 * r.length
    # One row of each group stays, and texts without a letter go.
    assert set(held) == {*plain} and all(held[r.doc_id] == r.doc_tokens for r in got)


def test_no_documents(spark, tokenizer_dir, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
