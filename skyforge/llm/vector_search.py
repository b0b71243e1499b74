"""Exact search for the vectors with the largest inner products, by KD-trees over shards.

The vectors are dealt into shards of bounded size, the queries into blocks. Each shard becomes a KD-tree
by median splits, with a tight bounding box around every leaf. A query visits the leaves in the order of
the largest product that their boxes allow, and stops when no box can reach its k-th best. A first search
over one shard gives every query a k-th score to start from in all others.

Vectors that are null, empty, or hold a null, NaN or infinite component take no part. Vectors of different
lengths are not compared. Ties go to the smaller id; rows with the query's own id are left out. Without
vectors or queries the result is empty.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyforge.llm.documents import staged

LEAF = 64


def build_leaves(points: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """(the row numbers in each leaf, the lower and the upper corners of their boxes)."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        axis = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        half = np.argpartition(own[:, axis], len(rows) // 2)
        todo += [rows[half[:len(rows) // 2]], rows[half[len(rows) // 2:]]]
    return leaves, np.array([points[r].min(axis=0) for r in leaves]), np.array([points[r].max(axis=0) for r in leaves])


def search_leaves(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score) of up to ``k`` best points for each query that reach the query's floor."""
    leaves, low, high = build_leaves(points)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    orders = np.argsort(-bounds, axis=1)
    found = []
    for query, own, floor, bound, order in zip(queries, query_ids, floors, bounds, orders):
        scores, names = np.zeros(0), np.zeros(0, dtype=np.int64)
        for leaf in order:
            if bound[leaf] < floor:
                break
            rows = leaves[leaf]
            products = points[rows] @ query
            take = (products >= floor) & (ids[rows] != own)
            if take.any():
                scores, names = np.concatenate([scores, products[take]]), np.concatenate([names, ids[rows[take]]])
                best = np.lexsort((names, -scores))[:k]
                scores, names = scores[best], names[best]
                if len(scores) == k:
                    floor = max(floor, scores[-1])
        found += [(int(own), int(i), int(s)) for i, s in zip(names, scores)]
    return found


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 5000, block_rows: int = 500) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products.

    Both tables have an integer ``id`` and a ``vector`` of whole numbers."""
    vectors, queries = staged(vectors.filter("size(vector) > 0"), "vectors"), staged(queries.filter("size(vector) > 0"), "vector-queries")
    shards, blocks = (max(1, math.ceil(t.count() / n)) for t, n in ((vectors, shard_rows), (queries, block_rows)))
    dealt = vectors.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"))
    asked = queries.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy().astype(float).reshape(table.num_rows, -1)

    def search(points: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if points.num_rows and wanted.num_rows:
            rows = search_leaves(matrix(points), points["id"].to_numpy(), matrix(wanted), wanted["id"].to_numpy(), wanted["floor"].to_numpy(), k)
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    def meet(points: DataFrame, wanted: DataFrame, n_shards: int) -> DataFrame:
        """Every block of queries against every shard."""
        points = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        wanted = wanted.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        key = ["width", "shard", "block"]
        return points.groupBy(*key).cogroup(wanted.groupBy(*key)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")

    first = meet(dealt.filter("shard = 0"), asked.withColumn("floor", F.lit(float("-inf"))), 1)
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("reached"))
    asked = asked.join(floors, asked["id"] == floors["query_id"], "left").withColumn("floor", F.coalesce("reached", F.lit(float("-inf")))).drop("query_id", "reached")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return meet(dealt, asked, shards).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
