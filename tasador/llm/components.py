"""Connected components of an undirected graph whose edges are a DataFrame.

First each task replaces the edges it holds by stars around the smallest vertex that they
reach, so dense groups shrink to one edge a vertex.  Then alternating star contraction
joins the stars of all tasks: every vertex points its larger neighbours at the smallest
vertex it sees, then its smaller ones, until nothing changes.  Each round is two
aggregations and joins; the edges of a round are written to the shared folder, so no
round depends on executors that held an earlier one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.storage import written

# Edges that a task turns into stars at a time (about 100 bytes each while it does).
TASK_EDGES = 1 << 20


def stars_of(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vertices of the edges ``(a, b)`` and the smallest vertex that each reaches."""
    vertices, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    least = np.arange(len(vertices))
    while True:
        x, y = least[a], least[b]
        apart = x != y
        if not apart.any():
            return vertices, vertices[least]
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while (least[least] != least).any():
            least = least[least]


def _task_stars(batches):
    """Stars of the edges of a task, ``TASK_EDGES`` at a time."""
    held, size = [], 0

    def stars():
        vertices, least = stars_of(*(np.concatenate([x[k] for x in held]) for k in (0, 1)))
        own = vertices != least
        return pa.record_batch([pa.array(vertices[own]), pa.array(least[own])], ["a", "b"])

    for batch in batches:
        held.append([batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)])
        size += batch.num_rows
        if size >= TASK_EDGES:
            yield stars()
            held, size = [], 0
    if held:
        yield stars()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (both.where("b > a").join(least, "a").where("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` of every vertex that has an edge to another.

    ``edges`` has two columns of whole numbers and should be a stored table, as it is read
    twice.  The component is the smallest vertex that can be reached.  Edges with a null end
    and loops are ignored.
    """
    a, b = (F.col(c).cast("long") for c in edges.columns[:2])
    now = edges.select(a.alias("a"), b.alias("b")).where("a <> b")
    tasks = max(1, math.ceil(edges.count() / TASK_EDGES))
    now, seen = written(now.coalesce(tasks).mapInArrow(_task_stars, "a long, b long"), "edges"), None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                       ).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        now = written(_small_star(_large_star(now)), "edges")
    stars = now.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
