"""Languages of texts, word by word.

The scripts of a word's letters narrow the languages it can be in.  Each remaining language
gives the word a score from its letter trigrams.  A Viterbi search labels the words so that
scores are high and changes of language few, which yields spans of mixed-language texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKET_BITS = 15
# What a change of language costs, in units of log probability.
SWITCH = 12.0
# Characters that are scored at a time.
CHARACTERS = 1 << 18

# First code points of ranges of scripts; a letter has the script of the last range that
# begins at or before it.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0700, "other"), (0x0750, "arabic"),
    (0x0780, "other"), (0x08A0, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x2C60, "latin"), (0x2C80, "other"), (0x3040, "kana"),
    (0x3100, "han"), (0x3130, "hangul"), (0x3190, "han"), (0xA000, "other"), (0xA720, "latin"),
    (0xA800, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"),
    (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"),
    (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"), (0x32000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


class LanguageModel(NamedTuple):
    """``scores[bucket, language]`` of letter trigrams and ``writes[script, language]``."""

    languages: list[str]
    scores: np.ndarray
    writes: np.ndarray


_tables: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each code point 0 if it is no letter, else its lower-case code point."""
    if not _tables:
        table = np.zeros(0x110000, np.uint32)
        for c in range(0x110000):
            if chr(c).isalpha():
                table[c] = ord(chr(c).lower()[0])
        starts = np.array([s for s, _ in SCRIPTS])
        codes = np.array([SCRIPT_NAMES.index(n) for _, n in SCRIPTS], np.uint8)
        _tables.extend([table, codes[np.searchsorted(starts, np.arange(0x110000), "right") - 1]])
    return _tables[0]


def _scripts() -> np.ndarray:
    """For each code point the place of its script in ``SCRIPT_NAMES``."""
    _letters()
    return _tables[1]


def _read(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Of joined texts: letters (0 elsewhere), trigram bucket at each letter, starts of
    words, and the first character of each text (n + 1 values)."""
    table = _letters()
    joined = "\n".join(t or "" for t in texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = table[points]
    before, after = np.r_[np.uint32(0), low[:-1]], np.r_[low[1:], np.uint32(0)]
    code = (low * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA6B)
            ^ after * np.uint32(0xC2B2AE35))
    code ^= code >> np.uint32(15)
    bucket = (code * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)
    begins = np.r_[0, np.cumsum([len(t or "") + 1 for t in texts])]
    return low, bucket, np.flatnonzero((low > 0) & (before == 0)), begins


def _runs(texts: list[str | None]):
    """First and end index of runs of texts of about ``CHARACTERS`` characters."""
    first = size = 0
    for k, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= CHARACTERS or k == len(texts) - 1:
            yield first, k + 1
            first, size = k + 1, 0


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``(text, lang)``; rows with a null ``lang`` are left out.

    What returns to the driver is one number per language and trigram bucket or script.
    """
    def count(batches):
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in _runs(texts):
                low, bucket, _, begins = _read(texts[first:last])
                for k, lang in enumerate(langs[first:last]):
                    own = slice(begins[k], begins[k + 1])
                    found = bucket[own][low[own] > 0]
                    scripts = _scripts()[low[own][low[own] > 0]]
                    total = held.setdefault(lang, np.zeros((1 << BUCKET_BITS) + len(SCRIPT_NAMES),
                                                           np.int64))
                    np.add.at(total, found, 1)
                    np.add.at(total, (1 << BUCKET_BITS) + scripts.astype(np.int64), 1)
        for lang, total in held.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at),
                                   pa.array(total[at])], ["lang", "bucket", "held"])

    rows = (labelled.select("text", "lang").where("lang is not null")
            .mapInArrow(count, "lang string, bucket long, held long")
            .groupBy("lang", "bucket").agg(F.sum("held").alias("held")).collect())
    languages = sorted({r["lang"] for r in rows})
    size = 1 << BUCKET_BITS
    counts = np.zeros((size + len(SCRIPT_NAMES), len(languages)))
    for lang, bucket, held in rows:
        counts[bucket, languages.index(lang)] = held
    grams, scripts = counts[:size] + 0.5, counts[size:]
    scores = np.log(grams / grams.sum(axis=0)).astype(np.float32)
    # A language writes a script in which a hundredth of its letters stand.
    return LanguageModel(languages, scores, scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1))


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The labelling of the rows with the highest sum of scores, less ``switch`` for each
    change of label.  Ties go to the smaller label."""
    total = scores.sum(axis=0)
    main = int(total.argmax())
    gain = np.cumsum(scores - scores[:, main:main + 1], axis=0)
    before = np.vstack([np.zeros((1, scores.shape[1])), gain])[:-1]
    low = np.minimum.accumulate(before, axis=0)
    # No stretch is worth a change from the main label and back, and no first and last stretch
    # together are worth the change of a path that never has the main label.
    if not len(scores) or ((gain - low).max() <= switch
                           and gain.max() + (gain[-1] - before).max() <= switch):
        return np.full(len(scores), main)
    back = np.empty(scores.shape, np.int64)
    held = np.zeros(scores.shape[1])
    labels = np.arange(scores.shape[1])
    for k, row in enumerate(scores):
        best = int(held.argmax())
        stay = held >= held[best] - switch
        back[k] = np.where(stay, labels, best)
        held = np.where(stay, held, held[best] - switch) + row
    path = np.empty(len(scores), np.int64)
    at = int(held.argmax())
    for k in range(len(scores) - 1, -1, -1):
        path[k] = at
        at = back[k, at]
    return path


def _labelled(texts: list[str | None], model: LanguageModel, switch: float
              ) -> tuple[list[str], list[float], list[list[dict]]]:
    """Main language, its share of the letters, and spans of equal language of each text."""
    languages, gram_scores, writes = model
    preds, shares, spans = [], [], []
    for first, last in _runs(texts):
        low, bucket, starts, begins = _read(texts[first:last])
        at = np.searchsorted(starts, begins)
        if len(starts) and languages:
            own = gram_scores[bucket]
            own[low == 0] = 0
            words = np.add.reduceat(own, starts, axis=0, dtype=np.float64)
            size = np.add.reduceat((low > 0).astype(np.int64), starts)
            can = writes[_scripts()[low[starts]]]
            can |= ~can.any(axis=1, keepdims=True)
            words = np.where(can, words, -1e6)
        for k in range(last - first):
            a, b = at[k], at[k + 1]
            if a == b or not languages:
                preds.append(UNKNOWN)
                shares.append(0.0)
                spans.append([])
                continue
            path = best_path(words[a:b], switch)
            held = np.bincount(path, size[a:b], len(languages))
            preds.append(languages[int(held.argmax())])
            shares.append(float(held.max() / held.sum()))
            cuts = np.r_[0, np.flatnonzero(np.diff(path)) + 1]
            place = np.r_[starts[a + cuts] - begins[k], begins[k + 1] - begins[k] - 1]
            spans.append([{"start": int(place[i]), "end": int(place[i + 1]),
                           "lang": languages[path[c]]} for i, c in enumerate(cuts)])
    return preds, shares, spans


def in_a_language(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """The rows of ``docs`` whose text is labelled with a language, as ``label_languages`` does.
    Texts are read once and all columns are kept."""
    def keep(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            preds, _, _ = _labelled(texts, model, switch)
            yield batch.filter(pa.array([p != UNKNOWN for p in preds], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def label_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """Languages of every text: ``doc_id``, ``lang_pred`` (that of most letters),
    ``score`` (its share of the letters) and ``spans`` of equal language, as structs of
    first character, end and language.

    ``lang_pred`` is ``und``, with score 0 and no spans, if the text is null, has no letter,
    or no language was learned.  Words in a script that no language writes can be in any.
    Null and repeated ids are returned as they are; an empty table gives an empty result;
    other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def label(batches):
        for batch in batches:
            preds, shares, spans = _labelled(batch.column(1).to_pylist(), model, switch)
            yield pa.record_batch(
                [batch.column(0), pa.array(preds, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                                     ("lang", pa.string())])))],
                ["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        label, f"doc_id {kind}, lang_pred string, score double, "
               "spans array<struct<start:long,end:long,lang:string>>")
