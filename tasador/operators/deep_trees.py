"""Regression trees with about as many leaves as the table has rows.

Such a tree doesn't fit one process.  MLlib grows its top, whose leaves deal the rows into
groups; each group then grows its own branch where its rows lie.  Only the top and sums per
feature reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.operators import trees as TR
from tasador.session import checkpointed

# Trees of more rows than this are grown in branches.
WHOLE_ROWS = 200_000
# Levels of the top, and most rows of a branch before the top gets more levels.
TOP_DEPTH, BRANCH_ROWS = 12, 500_000
# Candidate cuts of a feature, plus one.
BINS = 64


def coded(design: DataFrame, fit: Column, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows with ``keep``, ``_fit`` and the place of each feature among its candidate cuts,
    which are quantiles of the fitting rows: ``_codes`` and, for MLlib, ``features``."""
    cuts = design.where(fit).approxQuantile(list(features), [i / BINS for i in range(1, BINS)], 0.001)
    places = [f"_c{i}" for i in range(len(features))]
    x = Bucketizer(inputCols=list(features), outputCols=places, handleInvalid="keep",
                   splitsArray=[[-math.inf, *sorted(set(c) or {0.0}), math.inf] for c in cuts]
                   ).transform(design.drop("features"))
    x = VectorAssembler(inputCols=places, outputCol="features").transform(x)
    return checkpointed(x.select(*keep, F.coalesce(fit, F.lit(False)).alias("_fit"), "features",
                                 F.array(*[F.col(p).cast("tinyint") for p in places]).alias("_codes")))


def _best_cuts(codes, at, gaps, count, least, min_leaf, tried):
    """For each node the feature (-1: none) and code of the cut that removes the most squared
    error, and how much.  ``gaps`` are distances of the rows from the mean of their node."""
    first = np.r_[0, np.cumsum(count)[:-1]]
    best, feature, cut = least.copy(), np.full(len(count), -1), np.zeros(len(count), int)
    for f in range(codes.shape[1]):
        key = at * (2 * BINS) + codes[:, f]
        order = np.argsort(key, kind="stable")
        key, sums = key[order], np.cumsum(gaps[order])
        node = key // (2 * BINS)
        ends = np.flatnonzero((key[1:] != key[:-1]) & (node[1:] == node[:-1]))
        own = node[ends]
        low = ends + 1 - first[own]
        high = count[own] - low
        gain = np.where(np.minimum(low, high) >= min_leaf, sums[ends] ** 2 * (1 / low + 1 / high), 0)
        better = np.flatnonzero((gain > best[own]) & tried[own, f])
        better = better[np.lexsort((-gain[better], own[better]))]
        nodes, places = np.unique(own[better], return_index=True)
        chosen = better[places]
        best[nodes], feature[nodes] = gain[chosen], f
        cut[nodes] = key[ends[chosen]] % (2 * BINS)
    return feature, cut, best


def grow_branch(codes: np.ndarray, y: np.ndarray, fit: np.ndarray, depth: int, min_leaf: int = 1,
                subset: int | None = None, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Predictions for all rows of a tree grown level by level on those where ``fit`` holds, and
    the squared error that cuts on each feature removed.  With ``subset`` each node tries that
    many random features."""
    rng = np.random.default_rng(seed)
    width = codes.shape[1]
    codes = codes.astype(int)
    found, removed = np.empty(len(y)), np.zeros(width)
    live, node = np.arange(len(y)), np.zeros(len(y), int)
    for level in range(depth + 1):
        known = fit[live]
        at, own = node[known], y[live[known]]
        count = np.bincount(at)
        order = np.argsort(at, kind="stable")
        starts = np.r_[0, np.cumsum(count)[:-1]]
        low = np.minimum.reduceat(own[order], starts)
        high = np.maximum.reduceat(own[order], starts)
        mean = np.clip(np.bincount(at, own) / count, low, high)
        found[live] = mean[node]
        if level == depth:
            break
        tried = np.ones((len(count), width), bool)
        if subset:
            tried = rng.random(tried.shape).argsort(axis=1) < subset
        # Less than this is rounding.
        least = np.where(low < high, 1e-9 * (high - low) ** 2, np.inf)
        feature, cut, gain = _best_cuts(codes[live[known]], at, own - mean[at], count, least,
                                        min_leaf, tried)
        split = feature >= 0
        if not split.any():
            break
        removed += np.bincount(feature[split], gain[split], width)
        live, node = live[split[node]], node[split[node]]
        above = codes[live, feature[node]] > cut[node]
        node = np.unique(2 * node + above, return_inverse=True)[1]
    return found, removed


def _grow_top(rows: DataFrame, estimator, max_depth: int):
    """The top of a tree or forest, and ``rows`` with ``_leaves``, their leaf in each tree."""
    for depth in range(min(TOP_DEPTH, max_depth), max_depth + 1, 3):
        model = estimator.copy({estimator.maxDepth: depth}).fit(rows.where("_fit"))
        placed = model.setLeafCol("_leaf").transform(rows)
        leaf = F.col("_leaf")
        leaves = F.array(leaf) if dict(placed.dtypes)["_leaf"] == "double" else vector_to_array(leaf)
        placed = placed.withColumn("_leaves", leaves).drop("features", "_leaf", "prediction")
        largest = (placed.where("_fit").select(F.posexplode("_leaves")).groupBy("pos", "col").count()
                   .agg(F.max("count")).first()[0])
        if largest <= BRANCH_ROWS:
            break
    return model, placed, max_depth - depth


def predict_by_tree(design: DataFrame, fit: Column, label: str, features: Sequence[str],
                    keep: Sequence[str], max_depth: int | None = None,
                    min_leaf: int = 1) -> DataFrame:
    """Columns ``keep`` of all rows and the ``prediction`` of one tree grown on those where
    ``fit`` holds."""
    rows = coded(design, fit, features, list(dict.fromkeys([*keep, label])))
    _, placed, depth = _grow_top(rows, TR.single_tree(label, max_depth, min_leaf),
                                 min(max_depth or TR.MAX_DEPTH, TR.MAX_DEPTH))

    def branch(group: pd.DataFrame) -> pd.DataFrame:
        found, _ = grow_branch(np.stack(group["_codes"]), group[label].to_numpy(float),
                               group["_fit"].to_numpy(bool), depth, min_leaf)
        return group[list(keep)].assign(prediction=found)

    kinds = ", ".join(f"`{c}` {placed.schema[c].dataType.simpleString()}" for c in keep)
    return (placed.withColumn("_leaf", F.col("_leaves")[0]).drop("_leaves").groupBy("_leaf")
            .applyInPandas(branch, f"{kinds}, prediction double"))


def forest_importances(design: DataFrame, label: str, features: Sequence[str], forest,
                       subset: int) -> np.ndarray:
    """Each feature's share of the squared error that a forest removes, averaged over its trees.
    ``forest`` is an unbootstrapped MLlib estimator whose nodes try ``subset`` features."""
    rows = coded(design, F.lit(True), features, [label])
    top, placed, depth = _grow_top(rows, forest, forest.getMaxDepth())
    min_leaf = forest.getMinInstancesPerNode()

    def branch(key: tuple[Any, ...], group: pd.DataFrame) -> pd.DataFrame:
        y = group[label].to_numpy(float)
        _, removed = grow_branch(np.stack(group["_codes"]), y, np.ones(len(y), bool), depth,
                                 min_leaf, subset, [int(k) for k in key])
        return pd.DataFrame({"tree": [key[0]], "error": [((y - y.mean()) ** 2).sum()],
                             "removed": [removed]})

    sums = (placed.select(label, "_codes", F.posexplode("_leaves").alias("tree", "_leaf"))
            .groupBy("tree", "_leaf")
            .applyInPandas(branch, "tree int, error double, removed array<double>")
            .groupBy("tree").agg(F.sum("error").alias("error"), F.array(
                *[F.sum(F.col("removed")[i]) for i in range(len(features))]).alias("removed")))
    whole = rows.agg(F.var_pop(label) * F.count(label)).first()[0]
    shares = np.zeros(len(features))
    for r in sums.collect():
        # What the top removed is what its leaves have less than the whole table.
        own = top.trees[r.tree].featureImportances.toArray() * max(whole - r.error, 0) + r.removed
        shares += own / (own.sum() or 1)
    return shares / (shares.sum() or 1)
