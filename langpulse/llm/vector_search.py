"""Exact search for the vectors with the largest inner products, by KD-trees per shard.

Vectors are dealt into shards of bounded size.  Each shard builds a tree of
median splits whose nodes keep the tight box around their vectors.  For a
query, a box bounds the inner product of everything in it, so a search opens
the most promising box first and ends when no box can beat the k-th best score.
A first pass over one shard finds a k-th score for every query; the second pass
over all shards starts from it, so that most boxes are never opened where the
data allow it.

Components are turned into whole numbers, ``floor(scale * x)``, so scores are
exact and ties are true ties; the smaller id wins them.  Vectors that are NULL
or hold a NULL, NaN or infinite component take no part, neither do rows without
an id.  Vectors are compared with those of their own length.  Repeated rows
count once; rows with the query's id are the query itself.  A query with fewer
than k partners gets all of them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from langpulse.llm.shared import saved

SHARD_VECTORS = 8_192
QUERY_BLOCK = 2_048
LEAF_VECTORS = 128


class KDTree:
    """Boxes of a median-split tree over whole-number vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_VECTORS):
        largest = float(np.abs(vectors.astype(np.float64)).max(initial=0))
        # Floating point runs on the fast matrix product and is exact up to 2**53.
        self.exact = np.float64 if largest * largest * max(vectors.shape[1], 1) < 2 ** 53 else np.int64
        self.ids, self.vectors = ids, vectors.astype(self.exact)
        self.low, self.high, self.children, self.rows = [], [], [], []
        self._build(np.arange(len(ids)), leaf_size)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _build(self, root: np.ndarray, leaf_size: int) -> None:
        waiting = [(root, None, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node, held = len(self.rows), self.vectors[rows]
            if parent is not None:
                self.children[parent][side] = node
            low, high = held.min(axis=0), held.max(axis=0)
            self.low.append(low)
            self.high.append(high)
            split = len(rows) > leaf_size and (high > low).any()
            self.children.append([0, 0] if split else None)
            self.rows.append(None if split else rows)
            if split:
                order = np.argpartition(held[:, np.argmax(high - low)], len(rows) // 2)
                waiting += [(rows[order[:len(rows) // 2]], node, 0), (rows[order[len(rows) // 2:]], node, 1)]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, kth: np.ndarray, k: int):
        """The k best (query row, id, score) per query whose score is at least the query's ``kth``."""
        if len(queries) and float(np.abs(queries.astype(np.float64)).max(initial=0)) ** 2 * queries.shape[1] >= 2 ** 53:
            self.vectors, self.low, self.high = (x.astype(np.int64) for x in (self.vectors, self.low, self.high))
        queries = queries.astype(self.vectors.dtype)
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for q, query in enumerate(queries):
            bound, floor, best = bounds[q], kth[q], []
            waiting = [(-bound[0], 0)]
            while waiting:
                most, node = heapq.heappop(waiting)
                if -most < floor:
                    break
                if self.rows[node] is None:
                    for child in self.children[node]:
                        heapq.heappush(waiting, (-bound[child], child))
                    continue
                rows = self.rows[node]
                scores = self.vectors[rows] @ query
                near = np.flatnonzero((scores >= floor) & (self.ids[rows] != query_ids[q]))
                if len(near):
                    best += zip((-scores[near]).tolist(), self.ids[rows[near]].tolist(), strict=True)
                    best = heapq.nsmallest(k, best)
                    if len(best) == k:
                        floor = max(floor, -best[-1][0])
            for score, found in best:
                yield q, found, int(-score)


def whole_numbers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(F.transform(vector, lambda x: x.cast("double")), finite)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, ``id_col``, score): each query's k best vectors of ``vectors``, itself left out."""
    def prepared(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
        return df.where(F.col("id").isNotNull() & _usable(F.col("v"))) \
            .select("id", whole_numbers(F.col("v"), scale).alias("v"), F.size("v").alias("dims")).distinct()

    items = saved(prepared(vectors), "vectors")
    asked = saved(prepared(queries).groupBy("id", "dims").agg(F.min("v").alias("v")), "queries")
    shards = max(1, -(-items.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    deal = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    items, asked = items.withColumn("shard", deal(shards)), asked.withColumn("block", deal(blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            tree = KDTree(left["id"].to_numpy(), np.stack(left["v"]))
            ids = right["id"].to_numpy()
            found = [(ids[q], other, score) for q, other, score in
                     tree.search(ids, np.stack(right["v"]), right["kth"].to_numpy(), k)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    def scores(asked: DataFrame) -> DataFrame:
        """Each (shard, block of queries) is one task's work."""
        pairs = items.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) if blocks > 1 \
            else items.withColumn("block", F.lit(0))
        keys = ["dims", "shard", "block"]
        return pairs.groupBy(keys).cogroup(asked.groupBy(keys)) \
            .applyInPandas(search, "query_id long, id long, score long")

    lowest = -(1 << 62)
    first = scores(asked.withColumn("kth", F.lit(lowest)).withColumn("shard", deal(shards)))
    kth = saved(first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
                .where(F.col("n") == k).select(F.col("query_id").alias("id"), "kth"), "kth-scores")
    known = asked.join(kth, "id", "left").withColumn("kth", F.coalesce("kth", F.lit(lowest))) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scores(known).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
