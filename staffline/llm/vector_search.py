"""Exact nearest neighbours by inner product, with the threshold algorithm.

Vectors are dealt to blocks.  In a block, each dimension has its own sorted list
of the vectors.  The search goes down all lists at once, from both ends, and
scores in full every vector that it meets.  What it hasn't met lies between the
list positions in every dimension, which bounds its score.  A query is done when
its k-th best score is above that bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.common import read_table

BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 1_024
NEIGHBOURS = 20

# Vectors scored at once, which bounds the size of the score matrix.
_STEP = 4_096


def threshold_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For each query its ``k`` best vectors of other ids: ``(query row, id, score)`` as three arrays.

    ``ids`` must ascend, and ties go to the smaller id.  Values are integers; scores
    are exact as floats below 2 ** 53 and are computed as integers otherwise.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < 2.0**53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    least = -np.inf if kind is np.float64 else -np.iinfo(np.int64).max  # its negative is a number, too
    n, lists = len(vectors), np.argsort(vectors, axis=0, kind="stable")
    best = np.full((len(queries), 0), least, kind)
    rows = np.empty((len(queries), 0), np.int64)
    met, depth, open_ = np.zeros(n, bool), 0, np.arange(len(queries))
    done = []

    def close(which):
        found = best[which] > least
        at, place = np.nonzero(found)
        done.append((open_[which][at], ids[rows[which][at, place]], best[which][at, place]))

    while len(open_):
        further = min(n, max(2 * depth, _STEP // (2 * vectors.shape[1]), 1))
        ends = np.unique(np.concatenate([lists[depth:further].ravel(), lists[n - further : n - depth].ravel()]))
        ends, depth = ends[~met[ends]], further
        met[ends] = True
        for i in range(0, len(ends), _STEP):
            part = ends[i : i + _STEP]
            scores = queries[open_] @ vectors[part].T
            scores[query_ids[open_][:, None] == ids[part]] = least
            scores, places = np.hstack([best, scores]), np.hstack([rows, np.broadcast_to(part, scores.shape)])
            if scores.shape[1] > k:
                # All that reach the k-th score are looked at, so that ties are settled by id.
                bar = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
                width = int((scores >= bar).sum(axis=1).max())
                top = np.argpartition(-scores, min(width, scores.shape[1]) - 1, axis=1)[:, :width]
                scores, places = np.take_along_axis(scores, top, 1), np.take_along_axis(places, top, 1)
            order = np.lexsort((places, -scores), axis=1)[:, :k]
            best, rows = np.take_along_axis(scores, order, 1), np.take_along_axis(places, order, 1)
        if met.all():
            close(slice(None))
            break
        low, high = vectors[lists[depth - 1], np.arange(vectors.shape[1])], vectors[lists[n - depth], np.arange(vectors.shape[1])]
        bound = np.maximum(queries[open_], 0) @ high + np.minimum(queries[open_], 0) @ low
        sure = (best.shape[1] == k) & (best[:, -1] > bound)
        close(sure)
        open_, best, rows = open_[~sure], best[~sure], rows[~sure]
    return tuple(np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.empty(0, int),) * 3


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` best matches of each query: ``(query_id, rank, vec_id, score)``.

    Both inputs are ``(vec_id, vector)`` with integer components.  A query is never
    its own match, and ties go to the smaller ``vec_id``.  Rows with the same id
    and vector count once; a vector is only compared with those of its length.
    Rows without an id or a vector, and empty vectors, take no part.  With fewer
    than ``k`` other vectors, all of them are returned.
    """
    usable = "vec_id IS NOT NULL AND size(vector) > 0"
    vectors, queries = vectors.where(usable).distinct(), queries.where(usable).distinct()
    blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK_VECTORS), (queries, BLOCK_QUERIES)))
    held = vectors.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "dims": F.size("vector")})
    held = held.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    asked = queries.withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)), "dims": F.size("vector")})
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query_id": left.column("vec_id")[:0], "vec_id": left.column("vec_id")[:0], "score": pa.array([], pa.int64())})
        right = right.sort_by("vec_id")
        query_ids = left.column("vec_id").to_numpy()
        row, ids, scores = threshold_top_k(_matrix(left), query_ids, _matrix(right), right.column("vec_id").to_numpy(), k)
        return pa.table({"query_id": query_ids[row], "vec_id": ids, "score": scores.astype(np.int64)})

    keys = ["block", "part", "dims"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others, by components in 64ths."""
    table = read_table(spark, folder, "embeddings")
    finite = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
