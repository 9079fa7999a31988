"""Exact top-k inner-product search by the threshold algorithm.

Vectors are dealt into blocks.  In a block every dimension has a list of its
vectors sorted by value.  A query reads all lists in parallel from its better
end, scores each vector on first sight, and stops as soon as no unread vector
can reach its k-th best score: the bound is the query's product with the values
at the current depth.  The best of all blocks are then ranked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK_ROWS = 2048
QUERY_ROWS = 4096


def quantised(vector: Column, factor: int = 256) -> Column:
    """``floor(factor * x)`` of each component as a long; null if any is null or not finite."""
    valid = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(valid, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


class _Block:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, query: np.ndarray, own, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the k best vectors other than the query's own."""
        size, rising = len(self.ids), query >= 0
        unseen = self.ids != own
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, 32
        while depth < size:
            end = min(size, depth + step)
            fresh = np.zeros(size, bool)
            fresh[self.order[size - end: size - depth, rising]] = True
            fresh[self.order[depth:end, ~rising]] = True
            new = np.flatnonzero(fresh & unseen)
            unseen[new] = False
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            top = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[top], scores[top]
            reachable = np.where(rising, self.values[size - end], self.values[end - 1]) @ query
            # An unread vector with an equal score could still win by its id.
            if len(rows) == k and reachable < scores[-1]:
                break
            depth, step = end, step * 4
        return rows, scores


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5,
                       id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, id, score)``: the k vectors with the highest inner product.

    Both tables have a long id and an array of longs; products must fit 64 bits.
    A query is not compared with rows of its own id.  Ties go to the smaller id;
    fewer candidates give fewer rows.  Null ids, null or empty vectors and
    vectors of another length than the query take no part.  Of queries that share
    an id, the one with the smallest vector counts.
    """
    def usable(df):
        return (df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
                .where(F.col("id").isNotNull() & (F.size("vector") > 0)).withColumn("dims", F.size("vector")))

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(queries.count() / QUERY_ROWS))
    deal = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = usable(vectors).withColumn("block", deal(blocks)).withColumn("part", every(groups))
    right = asked.withColumn("part", deal(groups)).withColumn("block", every(blocks))

    def search(found, wanted):
        out = [(np.zeros(0, np.int64),) * 3]
        if found.num_rows and wanted.num_rows:
            matrix = lambda table: table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
            block = _Block(found["id"].to_numpy(), matrix(found))
            for own, query in zip(wanted["id"].to_numpy(), matrix(wanted)):
                rows, scores = block.best(query, own, k)
                out.append((np.full(len(rows), own), block.ids[rows], scores))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    key = ["dims", "block", "part"]
    best = left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(search, "query_id long, id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (best.withColumn("rank", ranked).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
