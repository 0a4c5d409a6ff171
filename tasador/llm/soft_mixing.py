"""Mixing documents to target shares when each belongs to several domains in part.

A classifier trained on a labelled table gives each document a probability per domain.  The
expected tokens of a domain are the documents' tokens times probability times rate.  Rates
are fitted by projected-gradient least squares: each step moves all rates against the gap
between expected and wanted totals, goes on a little in the direction of the step before, and
cuts the rates back to the allowed range.  A step needs one distributed sum per domain; rates
are never collected.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.storage import written

# Labelled documents that the classifier is trained on, chosen by a hash of their id, so that
# domains are as frequent among them as in the labelled table.
LABELLED_LIMIT = 8_000
FEATURES = 1 << 13
STEPS = 40
# Fitting ends once no allowed rates can make the gap smaller by this share of all tokens.
TOLERANCE = 0.001


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: Sequence[str],
                limit: int = LABELLED_LIMIT) -> PipelineModel:
    """Train the classifier on documents named by ``labelled`` (``doc_id``, ``domain``), of
    which ``limit`` are read at most."""
    label = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    chosen = (labelled.where(F.col("domain").isin(list(domains)) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("label", F.coalesce("text", F.lit("")).alias("text")), "labelled")
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(maxIter=30, regParam=0.01, family="multinomial"),
    ]).fit(rows)


def _weighted(weights: Column) -> Column:
    """A document's probabilities times ``weights``, summed."""
    return F.aggregate(F.zip_with(weights, "shares", lambda a, b: a * b), F.lit(0.0),
                       lambda x, y: x + y)


def _vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in values])


def _rate(steps: Sequence[tuple[np.ndarray, float]], most: float) -> Column:
    """The rate after all steps: 1 at first, then moved and cut back by each.  A step has a
    weight per domain, and says how far the rate goes on in the direction of the last step."""
    start = F.lit(min(1.0, most))
    if not steps:
        return start
    moves = F.array(*[F.struct(_vector(by).alias("by"), F.lit(float(on)).alias("on"))
                      for by, on in steps])

    def move(state: Column, step: Column) -> Column:
        ahead = state["now"] + step["on"] * (state["now"] - state["last"])
        moved = F.greatest(F.lit(0.0), F.least(F.lit(float(most)), ahead + _weighted(step["by"])))
        return F.struct(state["now"].alias("last"), moved.alias("now"))

    return F.aggregate(moves, F.struct(start.alias("last"), start.alias("now")), move,
                       lambda state: state["now"])


def domain_totals(held: np.ndarray, wanted: np.ndarray, limited: np.ndarray) -> np.ndarray:
    """Tokens that each domain gets of those it has (``held``).

    Domains that are not ``limited`` get their ``wanted`` shares of a budget that is as large
    as the scarcest of them allows; those without any tokens are left out.  A limited domain
    gets its share of the total at most, and all it has if that is less.  If only limited
    domains have tokens, there is nothing to measure the limits by and all are taken.
    """
    fixed = (wanted > 0) & (held > 0) & ~limited
    if not fixed.any():
        return held
    totals = np.where(fixed, wanted, 0.0) * (held[fixed] / wanted[fixed]).min()
    base, short = totals.sum(), np.zeros(len(held), bool)
    for _ in range(len(held) + 1):  # each pass finds the domains short of a smaller total
        total = (base + held[short].sum()) / (1 - wanted[limited & ~short].sum())
        short = limited & (held < wanted * total)
    return np.where(limited, np.minimum(held, wanted * total), totals)


def fit_rates(rows: DataFrame, shares: Sequence[float], most: float = 1.0, steps: int = STEPS,
              limited: Sequence[bool] | None = None,
              ) -> tuple[list[tuple[np.ndarray, float]], np.ndarray]:
    """Steps whose rates bring the expected domain totals as near to ``shares`` as any allowed
    rates can, and the totals that they reach.

    ``rows`` has ``tokens`` and ``shares``, the document's probability per domain.  The
    totals are those of ``domain_totals`` at rate ``most``.  If all documents have the same
    probabilities, no rates change the shares and all documents are taken at rate ``most``.

    For a gap between wanted and reached totals, the rates that suit it best are ``most`` for
    documents that lessen it and 0 for others.  What these would gain bounds what is still to
    be gained, so that fitting ends near the optimum whether or not the targets can be met.
    """
    n, wanted = len(shares), np.asarray(shares, float)
    at = [F.col("shares")[i] for i in range(n)]
    first = rows.agg(*[F.sum(F.col("tokens") * a) for a in at], *[
        F.sum(F.col("tokens") * a * b) for a in at for b in at]).first()
    if first[0] is None:
        return [], np.zeros(n)
    held, moments = np.array(first[:n], float), np.array(first[n:], float).reshape(n, n)
    if np.trace(moments) * held.sum() - held @ held <= 1e-9 * held.sum() ** 2:
        return [(np.full(n, float(most)), 0.0)], held * most
    target = domain_totals(held * most, wanted, np.asarray(limited or [False] * n))
    size = np.linalg.eigvalsh(moments)[-1]
    done: list[tuple[np.ndarray, float]] = []
    last = now = held * min(1.0, most)
    run = 0  # steps since the last one that turned back
    while len(done) < steps:
        on = run / (run + 3)
        gap, ahead = target - now, target - now - on * (now - last)
        done.append((ahead / size, on))
        rate = _rate(done, most)
        *sums, best = rows.agg(
            *[F.sum(F.col("tokens") * rate * a) for a in at],
            F.sum(F.col("tokens") * most * F.greatest(F.lit(0.0), _weighted(_vector(gap))))).first()
        least = np.sqrt(max(0.0, gap @ gap - 2 * (best - gap @ now)))
        if np.linalg.norm(gap) - least <= TOLERANCE * held.sum():
            done.pop()
            break
        last, now = now, np.array(sums, float)
        run = 0 if ahead @ (now - last) < 0 else run + 1
    return done, now


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                   most: float = 1.0, seed: int = 0, limited: Collection[str] = ()) -> DataFrame:
    """Rates with which documents are taken so that domains get their target shares.

    ``targets`` maps each domain of ``labelled`` to its share of all tokens (words here).  For
    the domains in ``limited`` it is an upper limit: few or no documents of them do not make
    the other domains smaller.  Documents belong to domains in part, so a limit can be lower than
    any rates reach while the other domains stay whole.  The rates are then those with the least
    squared distance to all totals, and the limit is exceeded: ``reached`` says by how much.
    Returns one row per document: ``doc_id``, ``n_tokens``, ``domains`` (probability by
    domain, in the order of ``targets``), ``rate`` from 0 to ``most``, ``copies``, the
    rate rounded up or down by a hash of doc_id so that its mean is the rate, and ``reached``,
    the share of each domain in the whole mixture (the same in all rows; zeros without tokens).  A null or
    empty text has no tokens and keeps the rate that its probabilities give.  Null and
    repeated ids are returned as they are.  An empty table gives an empty result, and
    without labelled rows every domain is equally probable and all rates are ``most``.
    Other columns are ignored.
    """
    domains = list(targets)
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = labelled.join(docs.select("doc_id").where("doc_id is not null"), "doc_id", "left_semi")
    if known.where(F.col("domain").isin(domains)).isEmpty():
        scored = text.select("doc_id", F.size(F.filter(
            F.split("text", r"\s+"), lambda w: w != "")).alias("tokens"),
                             F.array(*[F.lit(1 / len(domains))] * len(domains)).alias("shares"))
    else:
        scored = fit_domains(docs, labelled, domains).transform(text).select(
            "doc_id", F.size("words").alias("tokens"), vector_to_array("probability").alias("found"))
        filled = F.concat("found", F.array_repeat(F.lit(0.0), len(domains)))
        scored = scored.select("doc_id", "tokens", F.slice(filled, 1, len(domains)).alias("shares"))
    rows = written(scored, "domains")
    total = sum(targets.values())
    steps, totals = fit_rates(rows, [targets[d] / total for d in domains], most,
                              limited=[d in limited for d in domains])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(1 << 53)
    return rows.withColumn("rate", _rate(steps, most)).select(
        "doc_id", F.col("tokens").cast("long").alias("n_tokens"), F.col("shares").alias("domains"),
        "rate", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int"))
        .cast("int").alias("copies"), _vector(totals / (totals.sum() or 1.0)).alias("reached"))
