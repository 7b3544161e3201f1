"""Exact search for the largest inner products, with one ball tree per shard of the vectors.

The inner product of a query with any vector of a ball is at most (query . centre) + |query| * radius. A
search opens the most promising ball first and stops when no ball can reach the k-th best score so far. Every
query first searches one shard, and all shards then start from the k-th score found there.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS, QUERY_BLOCK, LEAF = 8192, 1024, 64
_HITS = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of numbers as one matrix; shorter rows end in zeros."""
    rows = vectors.to_pylist()
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


class BallTree:
    """Balls of up to LEAF vectors, halved along their widest column. Of equal vectors that fill a ball, only the
    k + 1 with the smallest ids are kept: more can never be among the best k of a query that may be one of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.balls = ids[order], vectors[order], []
        self._add(np.arange(len(ids)), k)

    def _add(self, rows: np.ndarray, k: int) -> int:
        own = self.vectors[rows]
        centre = own.mean(0)
        radius = float(np.sqrt(((own - centre) ** 2).sum(1).max()))
        number = len(self.balls)
        self.balls.append(None)
        width = own.max(0) - own.min(0)
        if not width.any():
            rows = rows[: k + 1]
        if len(rows) <= LEAF:
            self.balls[number] = centre, radius, rows, ()
        else:
            column = own[:, width.argmax()]
            low = column <= (column.max() + column.min()) // 2
            self.balls[number] = centre, radius, None, (self._add(rows[low], k), self._add(rows[~low], k))
        return number

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query, id, score) of each query's best k that reach its floor; ties go to smaller ids."""
        centres, radii = np.array([b[0] for b in self.balls]), np.array([b[1] for b in self.balls])
        bounds = queries @ centres.T + np.sqrt((queries.astype(float) ** 2).sum(1))[:, None] * radii
        bounds += 1e-9 * np.abs(bounds) + 1e-3  # for rounding
        exact_in_float = float(np.abs(queries).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * queries.shape[1] < 2**53
        vectors = self.vectors.astype(float) if exact_in_float else self.vectors
        out = []
        for q, (own, query) in enumerate(zip(query_ids.tolist(), queries.astype(vectors.dtype))):
            best: list[tuple[int, int]] = []  # (score, -id), the worst first
            least, bound = int(floors[q]), bounds[q].tolist()
            queue = [(-bound[0], 0)]
            while queue and -queue[0][0] >= least:
                _, _, rows, below = self.balls[ball := heapq.heappop(queue)[1]]
                for child in below:
                    heapq.heappush(queue, (-bound[child], child))
                if rows is None:
                    continue
                scores = vectors[rows] @ query
                for i in np.flatnonzero(scores >= least).tolist():
                    found = int(scores[i]), -int(self.ids[rows[i]])
                    if -found[1] == own:
                        continue
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, found)
                if len(best) == k:
                    least = max(least, best[0][0])
            out += [(own, -i, s) for s, i in best]
        return out


def top_products(vectors: DataFrame, is_query: F.Column, key: str = "vec_id", vector: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """The k largest inner products of every query row with all other rows: (query_id, rank, vec_id, score).

    Components become floor(scale * x), so scores are exact integers. Ranks start at 1; ties go to the smaller id.

    Nulls and edge cases: rows whose vector is null or has a null or non-finite component take no part, nor do
    null keys; missing components of shorter vectors count as 0; rows that repeat a key are separate candidates, but
    never for a query of that key; with fewer than k others all are returned.
    """
    fine = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & fine & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"), is_query.alias("asks")
    )
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n // SHARD_VECTORS)), max(1, -(-asking // QUERY_BLOCK))
    stored = rows.select("id", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"))
    queries = rows.where("asks").select(F.col("id").alias("query"), F.col("vector").alias("asked"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).distinct()

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        hits = []
        if left.num_rows and right.num_rows:
            mine, asked = _matrix(left["vector"]), _matrix(right["asked"])
            width = max(mine.shape[1], asked.shape[1])
            mine, asked = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (mine, asked))
            hits = BallTree(left["id"].to_numpy(), mine, k).search(right["query"].to_numpy(), asked, right["floor"].to_numpy(), k)
        columns = list(zip(*hits)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def ask(questions: DataFrame, every_block: DataFrame) -> DataFrame:
        """Bring blocks of queries to shards of vectors, each pair in one task."""
        return every_block.groupBy("shard", "block").cogroup(questions.groupBy("shard", "block")).applyInArrow(search, _HITS)

    lowest = F.lit(-(2**62)).cast("long").alias("floor")
    home = queries.select("query", "asked", "block", (F.col("block") % shards).alias("shard"), lowest)
    near = stored.withColumn("block", F.explode(F.expr(f"filter(sequence(0, {blocks - 1}), b -> b % {shards} = shard)")))
    first = ask(home, near).groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("found")).where(F.col("found") >= k)
    started = queries.join(first, F.col("query") == F.col("query_id"), "left").select("query", "asked", "block", F.coalesce("floor", F.lit(-(2**62))).alias("floor"))
    everywhere = started.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    hits = ask(everywhere, stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
