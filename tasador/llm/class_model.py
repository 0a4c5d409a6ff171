"""Scoring texts with a class-based word model.

Words belong to a few classes.  A word's probability is that of its class after the class of
the word before, times that of the word within its class.  Classes are found by exchange: in
each round every group of words moves to the class that makes the training texts likeliest.

Words with the same ending (whole words, if they are short) are one group and move together.
There is a fixed number of groups, so the table of classes stays small enough to send to every
task, whatever the vocabulary.  Counts of words are exact and never leave the cluster.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.slice_lookup import (SLICE_BYTES, look_up, one_row, packed,
                                      slice_numbers, unpacked)
from tasador.llm.storage import written
from tasador.llm.text_arrays import LOWER, Slice, text_slices, word_hashes, word_keys, word_spans

# Slices whose tokens share one list of keys, so that fewer keys are looked up.
JOINED = 4
CLASSES = 32
GROUP_BITS = 16
ENDING_BYTES = 6
ROUNDS = 5
# Added to each word's count in the plain word model.
EXTRA = 0.1
# Weight of a class's overall frequency against those after the class before.
PRIOR = 32.0
# The group and the key of the token that ends each text.
END = 2
END_KEY = np.uint64(END << 64 - GROUP_BITS)


class ClassModel(NamedTuple):
    """``classes`` of word groups, ``steps[before, after]`` between classes in log10, the
    number of tokens ``held`` by each class, the probability of an ``unknown`` word, and the
    number of all training ``tokens`` and distinct ``words``."""

    classes: np.ndarray
    steps: np.ndarray
    held: np.ndarray
    unknown: float
    tokens: int
    words: int


class Tokens(NamedTuple):
    """Tokens of some texts: distinct ``keys``, their counts in training texts (``trained``), the
    place of each token among the keys, and the texts' ids, kind and numbers of tokens."""

    keys: np.ndarray
    trained: np.ndarray
    places: np.ndarray
    doc_ids: pa.Array
    training: np.ndarray
    n_tokens: np.ndarray


def read_tokens(part: Slice, doc_ids: pa.Array, training: pa.Array) -> Tokens:
    """The tokens of a slice of texts.  A key begins with the bits of its group."""
    data = LOWER[part.data]
    starts, ends, first = word_spans(data, part.offsets)
    endings = word_hashes(data, np.maximum(starts, ends - ENDING_BYTES), ends)
    keys = word_keys(data, starts, ends) >> np.uint64(GROUP_BITS)
    keys |= endings & ~np.uint64((1 << 64 - GROUP_BITS) - 1)
    keys = np.insert(keys, first[1:], END_KEY)
    own, places = np.unique(keys, return_inverse=True)
    training, n_tokens = training.to_numpy(zero_copy_only=False), np.diff(first) + 1
    trained = np.bincount(places, np.repeat(training, n_tokens), len(own)).astype(np.int64)
    return Tokens(own, trained, places.astype(np.uint32), doc_ids, training, n_tokens)


def joined_tokens(parts: list[Tokens]) -> Tokens:
    """The tokens of several slices over one list of keys, of which frequent ones come first."""
    own, place = np.unique(np.concatenate([p.keys for p in parts]), return_inverse=True)
    cuts = np.cumsum([0] + [len(p.keys) for p in parts])
    places = np.concatenate([place[a:][p.places] for a, p in zip(cuts, parts)])
    common = np.argsort(-np.bincount(places, minlength=len(own)), kind="stable")
    rank = np.empty(len(own), np.int64)
    rank[common] = np.arange(len(own))
    trained = np.bincount(place, np.concatenate([p.trained for p in parts]), len(own))
    return Tokens(own[common], trained[common].astype(np.int64), rank[places],
                  pa.concat_arrays([p.doc_ids for p in parts]),
                  np.concatenate([p.training for p in parts]),
                  np.concatenate([p.n_tokens for p in parts]))


def token_slices(batches, joined: int = JOINED):
    """One row for each ``joined`` slices of ``(doc_id, text, training)`` batches: ``keys`` of
    its distinct tokens, their ``groups`` and counts in ``trained`` texts, and the place among
    them of each token of each document (``n_tokens``, with its end)."""
    number, held = slice_numbers(), []

    def row():
        all_ = joined_tokens(held)
        held.clear()
        return one_row(
            slice=next(number), keys=all_.keys.view(np.int64),
            groups=packed(all_.keys >> np.uint64(64 - GROUP_BITS)), trained=all_.trained,
            doc_ids=all_.doc_ids, training=all_.training, n_tokens=packed(all_.n_tokens),
            tokens=packed(all_.places))

    for batch in batches:
        for part in text_slices(batch.column(1), SLICE_BYTES):
            size = part.last - part.first
            held.append(read_tokens(part, *(batch.column(k).slice(part.first, size) for k in (0, 2))))
            if len(held) == joined:
                yield row()
    if held:
        yield row()


def neighbour_counts(slices: DataFrame, classes: np.ndarray) -> np.ndarray:
    """For each group of words, how many tokens of each class stand before and after its words
    in training texts.  Its size is fixed, and so is that of what each task sends."""
    size = 1 << GROUP_BITS

    def count(batches):
        total = np.zeros(2 * size * CLASSES, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                training = batch.column("training")[row].values.to_numpy(zero_copy_only=False)
                groups, n_tokens, tokens = (
                    unpacked(batch.column(n)[row]) for n in ("groups", "n_tokens", "tokens"))
                own = groups[tokens[np.repeat(training, n_tokens)]]
                kind = classes[own]
                # The end of a text also stands before the first word of the next.
                np.add.at(total, own * CLASSES + np.append(kind[-1:], kind[:-1]), 1)
                np.add.at(total, (size + own) * CLASSES + np.append(kind[1:], kind[:1]), 1)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["at", "held"])

    tasks = slices.sparkSession.sparkContext.defaultParallelism
    found = (slices.select("groups", "training", "n_tokens", "tokens").coalesce(tasks)
             .mapInArrow(count, "at long, held long")
             .groupBy("at").agg(F.sum("held").alias("held")).toArrow())
    total = np.zeros(2 * size * CLASSES, np.int64)
    total[found.column("at").to_numpy()] = found.column("held").to_numpy()
    return total.reshape(2, size, CLASSES)


def class_steps(before: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class (column) follows each class (row)."""
    steps = np.zeros((CLASSES, CLASSES))
    np.add.at(steps.T, classes, before)
    return steps


def exchanged(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The class in which each group of words makes the texts likeliest, as long as all other
    groups stay.  The end of a text keeps a class of its own."""
    before, after = counts
    steps = class_steps(before, classes) + 0.1
    held = steps.sum(axis=0)
    gain = (before @ np.log(steps / steps.sum(axis=1, keepdims=True))
            + after @ np.log(steps / steps.sum(axis=1, keepdims=True)).T
            - before.sum(axis=1, keepdims=True) * np.log(held))
    gain[:, 0] = -np.inf
    best = np.where(before.any(axis=1), gain.argmax(axis=1), classes)
    best[END] = 0
    return best


def first_classes(held: np.ndarray) -> np.ndarray:
    """The most frequent groups start a class each; all others share one."""
    classes = np.full(len(held), CLASSES - 1)
    held = held.copy()
    held[END] = 0
    top = np.argsort(-held, kind="stable")[:CLASSES - 2]
    classes[top] = 1 + np.arange(len(top))
    classes[END] = 0
    return classes


def fit_classes(slices: DataFrame, vocabulary: DataFrame, rounds: int = ROUNDS) -> ClassModel:
    """Fit the model on the training texts of ``slices``; ``vocabulary`` has their words."""
    group = F.shiftrightunsigned("key", 64 - GROUP_BITS).alias("group")
    groups = vocabulary.groupBy(group).agg(
        F.sum("held").alias("held"), F.count(F.lit(1)).alias("words"),
        F.count_if(F.col("held") == 1).alias("once")).toArrow().to_pydict()
    tokens, words, once = (int(sum(groups[name])) for name in ("held", "words", "once"))
    held = np.zeros(1 << GROUP_BITS)
    held[groups["group"]] = groups["held"]
    classes = first_classes(held)
    for left in range(rounds - 1, -1, -1):
        counts = neighbour_counts(slices, classes)
        if left:
            classes = exchanged(counts, classes)
    steps = class_steps(counts[0], classes)
    size = steps.sum(axis=0)
    share = size / max(tokens, 1)
    with np.errstate(divide="ignore"):
        log_steps = np.log10((steps + PRIOR * share) / (steps.sum(axis=1, keepdims=True) + PRIOR))
    # As many tokens are new as there are words seen once.
    unknown = (once + 0.5) / (tokens + 1) if tokens else 1.0
    return ClassModel(classes, log_steps, size, unknown, tokens, words)


def score_texts(docs: DataFrame, training: Column, rounds: int = ROUNDS) -> DataFrame:
    """The log10 probability of every text, learned from those where ``training`` holds.

    Words are separated by spaces and the control characters 9 to 13, with A to Z in lower
    case; each text ends with one more token.  Returns one row per document: ``doc_id``,
    ``training``, ``n_tokens``, ``n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score`` (from counts of single words) and ``score`` (from
    classes).  Both models count all unknown words as one.  Words are told apart by a 64-bit
    hash.  A null or empty text is its end alone.  Where ``training`` is null the text is not
    learned from.  Without training texts every token is unknown and all scores are 0.  Null
    and repeated ids are returned as they are; an empty table gives an empty result; other
    columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    slices = written(
        docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
        .mapInArrow(token_slices, "slice long, keys array<long>, groups binary, "
                    f"trained array<long>, doc_ids array<{kind}>, training array<boolean>, "
                    "n_tokens binary, tokens binary"), "tokens")
    vocabulary = written(
        slices.select(F.explode(F.arrays_zip("keys", "trained")).alias("word"))
        .where("word.trained > 0").groupBy(F.col("word.keys").alias("key"))
        .agg(F.sum("word.trained").alias("held")), "words")
    model = fit_classes(slices, vocabulary, rounds)

    def finish(own: pa.Table, found: pa.Table) -> pa.Table:
        groups, n_tokens, tokens = (
            unpacked(own.column(n)[0]) for n in ("groups", "n_tokens", "tokens"))
        held = np.zeros(len(groups), np.int64)
        held[found.column("place").to_numpy()] = found.column("held").to_numpy()
        kind_of = model.classes[groups]
        plain = np.log10((held + EXTRA) / (model.tokens + EXTRA * (model.words + 1)))
        within = np.full(len(groups), np.log10(model.unknown))
        known = held > 0
        within[known] = np.log10((1 - model.unknown) * held[known] / model.held[kind_of[known]])
        kinds = kind_of[tokens]
        # A text follows the end of another; each closes with an end itself.
        step = model.steps[np.append(kinds[-1:], kinds[:-1]), kinds]
        scores = np.where(known[tokens], step, 0) + within[tokens]
        first = np.cumsum(n_tokens) - n_tokens
        return pa.table({
            "doc_id": own.column("doc_ids")[0].values,
            "training": own.column("training")[0].values, "n_tokens": n_tokens,
            "n_known": np.add.reduceat(known[tokens].astype(np.int64), first),
            "train_tokens": np.full(len(first), model.tokens),
            "base_score": np.add.reduceat(plain[tokens], first),
            "score": np.add.reduceat(scores, first)})

    return look_up(slices.drop("trained"), vocabulary, finish,
                   f"doc_id {kind}, training boolean, n_tokens long, n_known long, "
                   "train_tokens long, base_score double, score double")
