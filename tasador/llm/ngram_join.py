"""Similar documents by exact Jaccard similarity of their word n-grams.

The n-grams of all documents are put in one global order, rarest first, and the order is
cut into fragments.  For a pair of documents the overlap is counted in each fragment
separately and summed; the sum decides.  What keeps this affordable:

* **Equal sets are one node.**  Documents are grouped by a digest of their n-gram set.
* **N-grams of a single set are dropped early.**  They never add to an overlap; only their
  number counts.  One shuffle of packed 8-byte hashes finds the rest.
* **Prefixes.**  Two similar sets share one of the rarest quarter of either set's n-grams,
  so only those are looked up.  Very frequent n-grams stand last in the order.
* **Linked groups are not expanded.**  The result is the connected components.  First each
  document is compared with its neighbours in a shuffled list of every prefix n-gram; that
  joins dense groups at linear cost.  Then one set of each component is compared with those
  of the components it shares prefix n-grams with.  Where their distance leaves room for a
  link of other members, all members are compared, block by block, so no link between
  components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm.components import connected_components
from tasador.llm.storage import written
from tasador.llm.text_arrays import (LOWER, mix, text_slices, window_hashes, word_hashes,
                                     word_spans)

# N-grams found in at least one of so many documents of a batch are candidates for the
# list of frequent n-grams; the list holds at most FREQUENT_LIMIT.  The list only shapes
# the global order and spreads work.  Results do not depend on it.
FREQUENT_SHARE = 64
FREQUENT_LIMIT = 20_000
# An n-gram's rank is the number of sets that have it; frequent ones stand behind all others.
FREQUENT_RANK = 1 << 40
# Ranks at which a new fragment of the global order begins: n-grams held by 2 or 3 sets,
# by 4 to 15, ... and the frequent ones.
FRAGMENT_STARTS = np.array([1 << 2, 1 << 4, 1 << 8, 1 << 16, 1 << 32])
# Postings of one n-gram that are shuffled into one window.
NEIGHBOUR_GROUP = 2_048
# N-grams of a document's prefix under which it is compared with neighbours first.
FIRST_GRAMS = 8
# N-grams of the sets of a component that are compared with others in one task.
BLOCK_GRAMS = 1 << 17


def ngram_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct n-gram hashes)`` of every text of a string column.

    A text of fewer than ``size`` words has one n-gram, all its words; one without words
    has none.
    """
    for part in text_slices(column):
        data = LOWER[part.data]
        starts, ends, first = word_spans(data, part.offsets)
        words = word_hashes(data, starts, ends)
        grams = window_hashes(words, size)
        for k in range(part.last - part.first):
            a, b = first[k], first[k + 1]
            own = grams[a:b - size + 1] if b - a >= size else window_hashes(words[a:b], b - a) \
                if b > a else grams[:0]
            yield part.first + k, np.unique(own)


def _digest(grams: np.ndarray) -> int:
    """A signed 64-bit digest of a set of hashes."""
    total = mix(np.array([grams.sum(), np.bitwise_xor.reduce(mix(grams ^ np.uint64(7))),
                          len(grams)], np.uint64))
    return int(mix(total[:1] ^ (total[1:2] * np.uint64(3)) ^ (total[2:] * np.uint64(5)))
               .view(np.int64)[0])


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    """One row per document (``doc_id``, ``n``, ``digest``) and, with a null ``n``, one per
    n-gram that is frequent in a batch (``gram``, ``count``)."""
    def scan(batches):
        for batch in batches:
            ids, ns, digests, grams = batch.column(0), [], [], []
            seen = set()
            for _, own in ngram_sets(batch.column(1), size):
                ns.append(len(own))
                digests.append(_digest(own) if len(own) else None)
                if len(own) and digests[-1] not in seen:
                    seen.add(digests[-1])
                    grams.append(own)
            n = len(ns)
            yield pa.record_batch([ids, pa.array(ns, pa.int64()), pa.array(digests, pa.int64()),
                                   pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())],
                                  ["doc_id", "n", "digest", "gram", "count"])
            if len(grams) > 1:
                found, count = np.unique(np.concatenate(grams), return_counts=True)
                often = count >= max(2, len(grams) / FREQUENT_SHARE)
                k = int(often.sum())
                yield pa.record_batch([pa.nulls(k, ids.type), pa.nulls(k, pa.int64()),
                                       pa.nulls(k, pa.int64()), found[often].view(np.int64),
                                       count[often].astype(np.int64)],
                                      ["doc_id", "n", "digest", "gram", "count"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n long, digest long, gram long, count long")


def _frequent(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """At most ``FREQUENT_LIMIT`` n-grams, sorted by hash, with the documents counted."""
    rows = (summaries.where("n is null").groupBy("gram").agg(F.sum("count").alias("count"))
            .orderBy(F.desc("count"), "gram").limit(FREQUENT_LIMIT).collect())
    grams = np.array([r["gram"] for r in rows], np.int64)
    held = np.array([r["count"] for r in rows], np.int64)
    order = np.argsort(grams)
    return grams[order], held[order]


def _found_in(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values a sorted table has, and their places in it."""
    if not len(table):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values, at


def shared_ngrams(docs: DataFrame, size: int, frequent: tuple[np.ndarray, np.ndarray],
                  buckets: int) -> DataFrame:
    """The n-grams that each distinct set shares with others, one row per fragment of the
    global order: ``digest``, ``n`` (size of the set), ``fragment``, ``grams`` (structs
    ``rank, gram`` in order), ``before`` (how many earlier fragments hold) and ``shared``
    (how many all hold).

    Hashes travel packed, grouped by bucket.  Copies within a batch travel once, and
    frequent n-grams are dealt by document, so no bucket gets all rows of a common one.
    """
    often, held_often = frequent

    def deal(batches):
        for batch in batches:
            seen, sets = set(), []
            for _, own in ngram_sets(batch.column(0), size):
                if len(own) and (d := _digest(own)) not in seen:
                    seen.add(d)
                    sets.append((d, own.view(np.int64)))
            if not sets:
                continue
            lens = np.array([len(s) for _, s in sets], np.int64)
            keys = np.repeat(np.array([d for d, _ in sets], np.int64), lens)
            grams = np.concatenate([s for _, s in sets])
            common, _ = _found_in(grams, often)
            to = np.where(common, keys, grams).view(np.uint64) % np.uint64(buckets)
            order = np.argsort(to.astype(np.uint16 if buckets < 65_536 else np.uint32),
                               kind="stable")
            ends = np.searchsorted(to[order], np.arange(buckets + 1))
            index = np.repeat(np.arange(len(sets), dtype=np.uint32), lens)[order]
            grams = grams[order]
            names = np.array([d for d, _ in sets], np.int64)
            sizes = lens.astype(np.int64)
            for b in np.flatnonzero(np.diff(ends)):
                at, count = np.unique(index[ends[b]:ends[b + 1]], return_counts=True)
                yield pa.record_batch(
                    [pa.array([int(b)], pa.int32()), pa.array([names[at].tobytes()]),
                     pa.array([sizes[at].astype(np.uint32).tobytes()]),
                     pa.array([count.astype(np.uint32).tobytes()]),
                     pa.array([grams[ends[b]:ends[b + 1]].tobytes()])],
                    ["bucket", "digests", "sizes", "counts", "grams"])

    def count(table: pa.Table) -> pa.Table:
        def read(name, kind):
            return np.concatenate([np.frombuffer(x.as_buffer(), kind)
                                   for x in table.column(name)])
        counts = read("counts", np.uint32)
        digests = np.repeat(read("digests", np.int64), counts)
        sizes = np.repeat(read("sizes", np.uint32), counts)
        grams = read("grams", np.int64)
        order = np.lexsort((digests, grams))
        grams, digests, sizes = grams[order], digests[order], sizes[order]
        new = np.ones(len(grams), bool)  # the first of equal (gram, digest) pairs
        new[1:] = (grams[1:] != grams[:-1]) | (digests[1:] != digests[:-1])
        grams, digests, sizes = grams[new], digests[new], sizes[new]
        starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        held = np.diff(np.r_[starts, len(grams)])
        ranks = np.repeat(held, held)
        common, at = _found_in(grams, often)
        if common.any():  # behind every counted n-gram, the most frequent last
            ranks = np.where(common, FREQUENT_RANK + held_often[at], ranks)
        keep = ranks > 1
        grams, digests, sizes, ranks = (x[keep] for x in (grams, digests, sizes, ranks))
        cut = np.searchsorted(FRAGMENT_STARTS, ranks, "right")
        order = np.lexsort((cut, digests))
        digests, sizes, cut, grams, ranks = (x[order] for x in (digests, sizes, cut, grams, ranks))
        new = np.ones(len(digests), bool)
        new[1:] = (digests[1:] != digests[:-1]) | (cut[1:] != cut[:-1])
        starts = np.flatnonzero(new)
        offsets = pa.array(np.r_[starts, len(digests)].astype(np.int32))
        pairs = pa.StructArray.from_arrays([pa.array(ranks), pa.array(grams)], ["rank", "gram"])
        return pa.table({"digest": digests[starts], "n": sizes[starts].astype(np.int64),
                         "fragment": cut[starts].astype(np.int32),
                         "grams": pa.ListArray.from_arrays(offsets, pairs)})

    dealt = docs.select("text").mapInArrow(
        deal, "bucket int, digests binary, sizes binary, counts binary, grams binary")
    parts = dealt.groupBy("bucket").applyInArrow(
        count, "digest long, n long, fragment int, grams array<struct<rank:long,gram:long>>")
    own = Window.partitionBy("digest")
    size = F.size("grams")
    # Dealt by digest once, which serves the grouping and both windows.
    return (parts.repartition("digest").groupBy("digest", "fragment")
            .agg(F.first("n").alias("n"),
                 F.array_sort(F.flatten(F.collect_list("grams"))).alias("grams"))
            .withColumn("before", F.sum(size).over(own.orderBy("fragment")) - size)
            .withColumn("shared", F.sum(size).over(own)))


def _overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """``a, b, na, nb, overlap`` of the pairs ``(a, b)`` that share an n-gram: the sizes of both
    sets and the sum of their overlaps in each fragment."""
    left = fragments.select(F.col("digest").alias("a"), "fragment", F.col("n").alias("na"),
                            F.col("grams.gram").alias("ga"))
    right = fragments.select(F.col("digest").alias("b"), "fragment", F.col("n").alias("nb"),
                             F.col("grams.gram").alias("gb"))
    partial = (pairs.select("a", "b").join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "na", "nb",
                       F.size(F.array_intersect("ga", "gb")).cast("long").alias("overlap")))
    return partial.groupBy("a", "b", "na", "nb").agg(F.sum("overlap").alias("overlap"))


def _reaches(shared: Column, total: Column, percent: int) -> Column:
    """Whether sets of ``total`` n-grams together are similar if they share ``shared``."""
    return shared * (100 + percent) >= total * percent


def _distance() -> Column:
    """Jaccard distance of the rows of ``_overlaps``."""
    return 1 - F.col("overlap") / (F.col("na") + F.col("nb") - F.col("overlap"))


def _first_links(table: pa.Table, percent: int) -> pa.Table:
    """``(a, b)``: each asking set ``a`` with a similar one among the others, if there is one.

    Rows are the fragments of sets: ``asks, digest, n, fragment, grams``.
    """
    asks, digest, n, fragment = (table.column(c).to_numpy() for c in (
        "asks", "digest", "n", "fragment"))
    grams = table.column("grams").combine_chunks()
    offsets, values = grams.offsets.to_numpy(), grams.values.to_numpy()
    names, first, at = np.unique(digest[~asks], return_index=True, return_inverse=True)
    sizes = n[~asks][first]
    rows, index = np.flatnonzero(~asks), {}
    for f in np.unique(fragment[rows]):
        own = fragment[rows] == f
        held = [values[offsets[r]:offsets[r + 1]] for r in rows[own]]
        owner = np.repeat(at[own], [len(x) for x in held])
        held = np.concatenate(held)
        order = np.argsort(held)
        index[f] = held[order], owner[order]

    links = []
    rows = np.flatnonzero(asks)
    rows = rows[np.argsort(digest[rows], kind="stable")]
    for own in np.split(rows, np.flatnonzero(np.diff(digest[rows])) + 1) if len(rows) else ():
        overlap = np.zeros(len(names), np.int64)
        for r in own:
            if fragment[r] not in index:
                continue
            held, owner = index[fragment[r]]
            wanted = values[offsets[r]:offsets[r + 1]]
            low = np.searchsorted(held, wanted)
            count = np.searchsorted(held, wanted, "right") - low
            hits = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            overlap += np.bincount(owner[hits], minlength=len(names))
        similar = np.flatnonzero(overlap * (100 + percent) >= (sizes + n[own[0]]) * percent)
        if len(similar):
            links.append((digest[own[0]], names[similar[0]]))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def _links_between(pairs: DataFrame, members: DataFrame, fragments: DataFrame,
                   percent: int) -> DataFrame:
    """Links between the components ``a`` and ``b`` of each pair, if they have any.

    All sets of the smaller component are compared with all of the larger, block by block:
    each task gets about ``BLOCK_GRAMS`` n-grams of either side, however large both are, and
    returns one link a set.  ``members`` has the ``component`` of each ``digest`` and how many
    n-grams it has (``shared``).
    """
    sizes = members.groupBy("component").agg(F.sum("shared").alias("grams"))
    sized = pairs
    for c in ("a", "b"):
        sized = sized.join(sizes.toDF(c, f"{c}_grams"), c)
    swap = F.col("a_grams") > F.col("b_grams")
    sized = written(sized.select(F.when(swap, F.col("b")).otherwise(F.col("a")).alias("few"),
                                 F.when(swap, F.col("a")).otherwise(F.col("b")).alias("many"),
                                 F.least("a_grams", "b_grams").alias("asking"),
                                 F.greatest("a_grams", "b_grams").alias("held")), "compared")
    blocks = sized.groupBy("many").agg(
        F.ceil(F.max("held") / BLOCK_GRAMS).alias("blocks"),
        F.ceil(F.sum("asking") / BLOCK_GRAMS).alias("parts"))

    def deal(count: str) -> Column:
        return F.pmod(F.xxhash64("digest"), F.col(count))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    asking = (sized.select("few", "many").join(members.withColumnRenamed("component", "few"), "few")
              .join(blocks, "many")
              .select("many", "digest", F.lit(True).alias("asks"), each("blocks").alias("block"),
                      deal("parts").alias("part")))
    held = (blocks.join(members.withColumnRenamed("component", "many"), "many")
            .select("many", "digest", F.lit(False).alias("asks"), deal("blocks").alias("block"),
                    each("parts").alias("part")))
    sets = fragments.select("digest", "n", "fragment", F.col("grams.gram").alias("grams"))
    return (asking.union(held).join(sets, "digest").groupBy("many", "block", "part")
            .applyInArrow(lambda table: _first_links(table, percent), "a long, b long"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that are linked by similar n-gram sets.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  Two
    documents are linked when their distinct ``size``-word n-grams have a Jaccard
    similarity of at least ``percent`` %.  Returns one row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id that links reach.

    A text of fewer than ``size`` words has one n-gram, the whole sequence.  A null text or
    one without words has none, and its document stands alone.  Rows with a repeated doc_id
    are separate documents; a null doc_id is returned and links others, but never names a
    component unless all its members lack an id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    summaries = written(_summaries(docs, size), "summaries")
    known = summaries.where("n is not null").select("doc_id", "n", "digest")
    fragments = written(shared_ngrams(docs, size, _frequent(summaries), buckets), "fragments")

    # N-grams of no other set come first in the order; the prefix goes on after them.
    alone = F.col("n") - F.col("shared")
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    postings = written(
        fragments.select("digest", "n", "before", alone.alias("alone"), F.posexplode(
            F.slice("grams", 1, F.greatest(prefix - alone - F.col("before"), F.lit(0)).cast("int"))))
        .withColumn("pos", F.col("before") + F.col("pos"))
        .select(F.col("col.gram").alias("gram"), F.col("col.rank").alias("rank"), "digest", "n",
                "pos", (F.col("alone") + F.col("pos")).alias("at")), "postings")

    def similar(pairs: DataFrame) -> DataFrame:
        return _overlaps(pairs, fragments).where(
            _reaches(F.col("overlap"), F.col("na") + F.col("nb"), percent)).select("a", "b")

    held = F.when(F.col("rank") > FREQUENT_RANK, F.col("rank") - FREQUENT_RANK).otherwise(
        F.col("rank"))
    salt = F.pmod(F.xxhash64("digest"), F.ceil(held / NEIGHBOUR_GROUP))
    order = Window.partitionBy("gram", "salt").orderBy(F.xxhash64("digest", "gram"))
    neighbours = (postings.where(F.col("pos") < FIRST_GRAMS).withColumn("salt", salt)
                  .select("digest", "n", F.lead("digest").over(order).alias("other"),
                          F.lead("n").over(order).alias("m"))
                  .where(F.col("other").isNotNull()
                         & (100 * F.least("n", "m") >= percent * F.greatest("n", "m"))))
    first = neighbours.select(F.least("digest", "other").alias("a"),
                              F.greatest("digest", "other").alias("b")).distinct()
    groups = connected_components(written(similar(first), "links"))

    # The set that names a component is its pivot.  ``away`` is a set's distance from it.
    away = _overlaps(groups.where("vertex <> component").select(
        F.col("component").alias("a"), F.col("vertex").alias("b")), fragments)
    members = written(
        fragments.where("before = 0").select("digest", "shared")
        .join(groups.withColumnRenamed("vertex", "digest"), "digest", "left")
        .join(away.select(F.col("b").alias("digest"), _distance().alias("away")), "digest", "left")
        .select("digest", "shared", F.coalesce("component", "digest").alias("component"),
                F.coalesce("away", (F.col("digest") != F.coalesce("component", "digest"))
                           .cast("double")).alias("away")), "members")

    # Components that meet under an n-gram and may hold a similar pair by their sizes.
    sides = postings.join(members, "digest").groupBy("gram", "component").agg(
        F.min("n").alias("least"), F.max("n").alias("most"),
        F.max(F.col("n") - F.col("at")).alias("rest"))
    x, y = (sides.select("gram", *[F.col(c).alias(f"{side}_{c}") for c in sides.columns[1:]])
            for side in "xy")
    meet = written(x.join(y, "gram").where(
        (F.col("x_component") < F.col("y_component"))
        & (100 * F.col("x_most") >= percent * F.col("y_least"))
        & (100 * F.col("y_most") >= percent * F.col("x_least"))
        & _reaches(F.least("x_rest", "y_rest"), F.col("x_least") + F.col("y_least"), percent)
    ).select(F.col("x_component").alias("a"), F.col("y_component").alias("b")).distinct(),
        "meetings")
    pivots = written(_overlaps(meet, fragments), "pivots")
    groups = connected_components(written(
        groups.union(pivots.where(_reaches(F.col("overlap"), F.col("na") + F.col("nb"), percent))
                     .select("a", "b")), "links"))

    # Distances obey the triangle inequality: two components hold no similar pair if their
    # pivots are further apart than their sets are from the pivots, and the limit.
    radius = members.groupBy("component").agg(F.max("away").alias("away"))
    close = meet.join(pivots.select("a", "b", _distance().alias("gap")), ["a", "b"], "left")
    for c in ("a", "b"):
        close = (close.join(radius.toDF(c, f"{c}_away"), c)
                 .join(groups.toDF(c, f"{c}_now"), c, "left"))
    reach = F.col("a_away") + F.col("b_away")
    close = close.where(
        (reach > 0) & (F.coalesce("gap", F.lit(1.0)) - reach <= 1 - percent / 100 + 1e-9)
        & (F.coalesce("a_now", "a") != F.coalesce("b_now", "b"))).select("a", "b")
    more = written(_links_between(close, members, fragments, percent), "links")
    joined = groups if more.isEmpty() else connected_components(
        written(groups.union(more), "links"))

    named = known.join(joined.withColumnRenamed("vertex", "digest"), "digest", "left").select(
        "doc_id", "n", F.coalesce("component", "digest").alias("component"))
    least = (named.where("component is not null").groupBy("component")
             .agg(F.min("doc_id").alias("component_id")))
    return named.join(least, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
