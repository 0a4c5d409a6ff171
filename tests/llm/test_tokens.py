"""Token planes and packing against direct encoding of every text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tasador.llm.cost_packing import assign, pack_by_cost
from tasador.llm.text_arrays import text_slices
from tasador.llm.token_planes import join_planes, read_token_planes, split_planes, write_token_planes
from tasador.llm.word_encoder import WordEncoder


def direct(path: str, texts, end_id: int) -> list:
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(path)
    return [own.encode(t or "", add_special_tokens=False).ids + [end_id] for t in texts]


def joined(texts) -> tuple:
    """The texts as one slice of a text column."""
    part, = text_slices(pa.array(texts, pa.string()), 1 << 30)
    return part.data, part.offsets


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_memory_equals_direct_encoding(tokenizer_dir, odd_texts, name):
    path = f"{tokenizer_dir}/{name}"
    own = WordEncoder(path, memory=50)
    short = ["one", "'tis so", "'s 's", "'re", "'ve", "'m", "'lls", "'d 'tis", "!? a"]
    spaces = [" \u00a0 \u00a0 x", "a \u00a0 \u00a0", "x\n  y", "x\n\nY", "x.\nY", "à \u3000 b", "\x1c a\x1f b",
              "a.b,c 'x's d's", "<|endoftext|>", "a  <|endoftext|> b<|endoftext|>.", "\x01 a \x01",
              "ÀÉ ĮSTANBUL İstanbul ǅ ª º µ", "e\u0301 \u0301x", "x" * 200 + " " + "x" * 200, "I'Ll a'b"]
    for texts in (odd_texts, odd_texts[::-1], short, spaces):
        ids, lens = own.encode(*joined(texts), 7)
        want = direct(path, texts, 7)
        assert lens.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [1, 7, 8, 1000])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert join_planes(split_planes(ids, bits), n).tolist() == ids.tolist()


@pytest.mark.parametrize("bits", [False, True])
def test_token_folder_round_trip(spark, odd_docs, tokenizer_dir, tmp_path, bits):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    write_token_planes(odd_docs, str(tmp_path / "out"), path, 0, block_ids=500, bits=bits)
    got = read_token_planes(spark, str(tmp_path / "out")).orderBy("start").collect()
    rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""), r)
                  for r in odd_docs.select("doc_id", "text").collect())
    start = 0
    for row, (_, doc), ids in zip(got, rows, direct(path, [r.text for _, r in rows], 0), strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table_has_no_tokens(spark, no_docs, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    write_token_planes(no_docs, str(tmp_path / "out"), path, 0)
    assert read_token_planes(spark, str(tmp_path / "out")).count() == 0
    assert pack_by_cost(no_docs, path, 0).count() == 0


def test_packing_holds_every_token_once(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = odd_docs.select("doc_id", "text").where("doc_id <> 5").collect()
    got = pack_by_cost(odd_docs.where("doc_id <> 5"), path, 2, capacity=256).collect()
    want = dict(zip([r.doc_id for r in rows], direct(path, [r.text for r in rows], 2)))
    found, filled = {}, {}
    for p in sorted(got, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(found.setdefault(p.doc_id, [])) and len(ids) == p.length
        assert p.doc_tokens == len(want[p.doc_id])
        found[p.doc_id] += ids
    assert found == want
    for p in sorted(got, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(n == 256 or n & (n - 1) == 0 for n in filled.values())


def test_sequences_cost_about_the_same():
    lengths = np.random.default_rng(1).integers(1, 3_000, 800)
    placed = assign(lengths, 4096)
    cost, pieces = {}, 0
    for _, _, length, sequence, _ in placed:
        cost[sequence] = cost.get(sequence, 0) + length + length * length / 4096
        pieces += 1
    full = sorted(cost.values())[15:]
    assert max(full) < 1.5 * min(full)
    assert pieces < 1.5 * len(lengths)
