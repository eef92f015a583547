"""Exact nearest vectors by inner product, with a KD-tree in each shard.

A shard's vectors are split at medians into leaves with tight bounding boxes.
The box gives the best score any of its vectors can reach, so a query visits
leaves from the most promising on, and stops once no box can beat its kth best
score.  That score comes from one shard first and then goes along to all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdeck.llm.common import keep

SHARD, BLOCK, LEAF = 16_384, 65_536, 256
FOUND = "query_id long, vec_id long, score long"


def leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf: halves at the median of the widest dimension until they are small."""
    out, open_ = [], [rows]
    while open_:
        rows = open_.pop()
        wide = np.ptp(points[rows], axis=0)
        if len(rows) <= LEAF or not wide.any():
            out += np.array_split(rows, -(-len(rows) // LEAF))
            continue
        order = rows[np.argsort(points[rows, wide.argmax()], kind="stable")]
        open_ += [order[: len(order) // 2], order[len(order) // 2 :]]
    return out


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros; exact floats where products stay exact."""
    values = lists.combine_chunks()
    sizes = np.diff(values.offsets.to_numpy())
    flat = values.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int):
    """The ``k`` best vectors of a shard for each query, leaving out those below its bound."""
    order = np.argsort(ids, kind="stable")
    ids, points, n = ids[order], points[order], len(ids)
    # scores and ranks of ids share one number, so ties go to the smaller id
    reach = int(np.abs(points).max(initial=1)) * int(np.abs(queries).max(initial=1)) * points.shape[1]
    kind = np.float64 if reach < 1 << 52 else object
    whole = np.int64 if reach < (1 << 61) // (n + 1) else object
    tree = leaves(points, np.arange(n))
    low, high = np.array([points[r].min(axis=0) for r in tree]).astype(kind), np.array([points[r].max(axis=0) for r in tree]).astype(kind)
    points, queries = points.astype(kind), queries.astype(kind)
    join = lambda scores, ranks: scores.astype(whole) * n + ranks
    caps = join(np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T, n - 1)
    floor = -(reach + 1) * n
    best = np.full((len(queries), k), floor, whole)
    least = np.maximum(bounds.astype(whole), -reach) * n
    visits = np.argsort(-caps, axis=1, kind="stable")
    for turn in range(len(tree)):
        leaf = visits[:, turn]
        active = np.flatnonzero(caps[np.arange(len(queries)), leaf] >= np.maximum(best[:, -1], least))
        if not len(active):
            break
        active = active[np.argsort(leaf[active], kind="stable")]
        for own in np.split(active, np.flatnonzero(np.diff(leaf[active])) + 1):
            rows = tree[leaf[own[0]]]
            keys = join(queries[own] @ points[rows].T, n - 1 - rows)
            keys[ids[rows] == query_ids[own][:, None]] = floor
            both = np.concatenate([best[own], keys], axis=1)
            best[own] = -np.sort(-both, axis=1)[:, :k]
    q, j = np.nonzero((best > floor) & (best >= least[:, None]))
    key = best[q, j]
    return query_ids[q], ids[(n - 1 - key % n).astype(np.int64)], (key // n).astype(np.int64)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best partners of each query row among all rows with another id.

    Components become ``floor(scale * x)`` and the score is the inner product of
    these whole numbers.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id.  Vectors that are NULL, or hold NULL or
    non-finite components, and rows without an id take no part.  Shorter vectors
    count as filled up with zeros.  Rows that repeat an id and vector count once.
    """
    x = F.col("embedding").cast("array<double>")
    good = F.col("vec_id").isNotNull() & F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    rows = vectors.withColumn("_query", F.coalesce(is_query, F.lit(False))).filter(good)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("v"), "_query").distinct()
    rows = keep(rows, "vectors")
    count, asked, width = rows.agg(F.count("id"), F.count_if("_query"), F.max(F.size("v"))).first()
    shards, blocks = -(-count // SHARD), -(-asked // BLOCK)
    if not asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # a block of queries meets each shard once; both sides of a meeting have a bounded size
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "v")
    queries = rows.filter("_query").select(F.col("id").alias("asked"), F.col("v").alias("q"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("part"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        q, v, s = search(left["id"].to_numpy(), _matrix(left["v"], width), right["asked"].to_numpy(), _matrix(right["q"], width), right["bound"].to_numpy(), k)
        return pa.table({"query_id": q, "vec_id": v, "score": s})

    def visit(asked: DataFrame, which: Column, first: int, last: int) -> DataFrame:
        spread = asked.select(F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))).alias("place"), "part", "asked", "q", "bound")
        return held.filter(which).groupBy("shard", "block").cogroup(spread.groupBy("place", "part")).applyInArrow(meet, FOUND)

    lowest = -(1 << 62)
    found = keep(visit(queries.withColumn("bound", F.lit(lowest)), F.col("shard") == 0, 0, 0), "vectors-first")
    if shards > 1:
        kth = found.groupBy("query_id").agg(F.when(F.count("score") == k, F.min("score")).alias("kth"))
        bounded = queries.join(kth, F.col("asked") == F.col("query_id"), "left").select("asked", "q", "part", F.coalesce("kth", F.lit(lowest)).alias("bound"))
        found = found.unionByName(visit(bounded, F.col("shard") > 0, 1, shards - 1))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
