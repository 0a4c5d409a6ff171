"""Token alignment against an alignment of every text by its byte ranges."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tasador.llm.token_alignment import align_tokens, byte_tokens, group_ends, piece_tokens


def brute_force(texts, byte_file: str, piece_file: str) -> list[tuple]:
    """Encode each text in one call and compare all byte ranges."""
    import sentencepiece
    from tokenizers import Tokenizer

    one, two = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(
        model_file=piece_file)
    one.encode_special_tokens = True
    spelled = byte_tokens(byte_file), piece_tokens(two)
    docs, count = [], Counter()
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        joined = [b"".join(s[i] for i in ids) for s, ids in zip(spelled, (a, b))]
        if not text or joined != [(" " + text).encode()] * 2:
            docs.append(([], [], [], ""))
            continue
        ends = [np.cumsum([len(s[i]) for i in ids]).tolist() for s, ids in zip(spelled, (a, b))]
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                 if max(([0] + ends[0])[i], ([0] + ends[1])[j]) < min(ends[0][i], ends[1][j])]
        groups, p, q = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[p:i])) + "|" + ",".join(map(str, b[q:j])))
            p, q = i, j
        count.update(links)
        docs.append((a, b, links, ";".join(groups)))
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    return [(len(a), len(b), groups.count(";") + bool(groups), len(links),
             sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
             groups and sha256(groups.encode()).hexdigest()) for a, b, links, groups in docs]


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"


def test_equals_brute_force(spark, odd_texts, files):
    texts = [t if t is None or len(t) < 600 else t[:600] for t in odd_texts]
    texts += ["a▁b", "▁", "\x00 a", "x\n  y   z", "<s> </s> <0x41>", "it's 'tis",
              "한국어 \U0001f600\U0001f600", "internationalisation " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = [tuple(r)[1:] for r in align_tokens(docs, *files).orderBy("doc_id").collect()]
    assert got == brute_force(texts, *files)


def test_odd_ids_and_no_rows(odd_docs, no_docs, files):
    got = align_tokens(odd_docs, *files).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(
        str(r.doc_id) for r in odd_docs.select("doc_id").collect())
    assert align_tokens(no_docs, *files).count() == 0


def test_one_long_group():
    first = np.arange(2, 4002, 2)
    second = np.r_[np.arange(1, 4000, 2), 4000]
    ends = group_ends(first, second)
    assert set(ends[0]) == set(ends[1]) == {len(first) - 1}
