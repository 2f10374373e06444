"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards of equal size. Each shard builds a KD-tree: it
halves its vectors at the median of their widest component and keeps the tight
box around every part. A query's product with anything in a box has a bound, so
it visits the most promising box first and stops when no box left can improve
on its k-th best score. A query first searches one shard; the score found there
goes with it to all others, where it rules out boxes from the start.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.common import written
from meterwise.llm.integer_vectors import BLOCK, QUERIES, blocks, matrix, meeting, products, to_each, whole

#: Vectors in a leaf of a tree, at most, unless they are equal.
LEAF = 128
#: Queries whose bounds are computed together.
STRIP = 1024
FOUND = "query_id long, vec_id long, score long"


class BoxTree:
    """A KD-tree over the rows of a matrix: nodes with their tight boxes; leaves are runs of ``order``."""

    def __init__(self, x: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(x))
        self.ends: list[tuple[int, int]] = [(0, len(x))]
        self.children: list[int] = []  # the first of a node's two children, 0 for a leaf
        low, high = [], []
        for a, b in self.ends:  # grows while it is read
            rows = x[self.order[a:b]]
            low.append(rows.min(0))
            high.append(rows.max(0))
            width = high[-1] - low[-1]
            if b - a <= leaf or not width.any():
                self.children.append(0)
                continue
            middle = (a + b) // 2
            self.order[a:b] = self.order[a:b][np.argpartition(rows[:, width.argmax()], middle - a)]
            self.children.append(len(self.ends))
            self.ends += [(a, middle), (middle, b)]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest product that each query can have with a point of each node's box."""
        zero = queries.dtype.type(0)
        return products(np.maximum(queries, zero), self.high.T) + products(np.minimum(queries, zero), self.low.T)


def search_tree(
    x: np.ndarray, ids: np.ndarray, tree: BoxTree, query: np.ndarray, own: int, bounds: np.ndarray, k: int, floor: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the query's ``k`` best rows, best first; rows below ``floor`` may be left out."""
    best_ids, best = ids[:0], np.zeros(0, np.int64)
    least = -np.inf if floor is None else floor
    queue = [(-bounds[0], 0)]
    while queue and -queue[0][0] >= least:  # an equal score can win by its id
        _, node = heapq.heappop(queue)
        child = tree.children[node]
        if child:
            for i in (child, child + 1):
                if bounds[i] >= least:
                    heapq.heappush(queue, (-bounds[i], i))
            continue
        rows = tree.order[slice(*tree.ends[node])]
        score = products(x[rows], query).astype(np.int64)
        fits = (score >= least) & (ids[rows] != own)
        if fits.any():
            best_ids, best = np.append(best_ids, ids[rows[fits]]), np.append(best, score[fits])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            if len(best) == k:
                least = max(least, best[-1])
    return best_ids, best


def _searched(asked: DataFrame, held: DataFrame, k: int) -> DataFrame:
    """The best rows of each block for the queries that meet it: ``query_id, vec_id, score``."""

    def find(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and vectors.num_rows:
            x, ids = matrix(vectors["vector"]), vectors["vec_id"].to_numpy()
            tree, asks = BoxTree(x), matrix(queries["vector"])
            own, floors = queries["vec_id"].to_numpy(), queries["least"].to_pylist()
            for at in range(0, len(asks), STRIP):
                for i, bounds in enumerate(tree.bounds(asks[at : at + STRIP]), at):
                    near, score = search_tree(x, ids, tree, asks[i], own[i], bounds, k, floors[i])
                    found.append((np.full(len(near), own[i]), near, score))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return meeting(asked, held, find, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(embeddings: DataFrame, asks: Column, k: int = 10, scale: float = 1024, block: int = BLOCK) -> DataFrame:
    """The ``k`` rows with the largest inner products for every query: ``query_id, rank, vec_id, score``.

    ``embeddings`` has ``vec_id, embedding``; ``asks`` marks the rows that are queries.
    Components are multiplied by ``scale`` and rounded down, so scores are whole
    numbers and exact. All rows but the query's own id are candidates; ties go to
    the smaller id, and a query with fewer candidates gets all of them. Only vectors of
    equal length are compared. Rows with a null id, and vectors that are null or hold
    null, non-finite or huge components, take no part. Rows that repeat an id count
    once, as the smallest of their vectors.
    """
    rows = embeddings.select("vec_id", whole(F.col("embedding"), scale).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = rows.where("vec_id is not null and vector is not null").groupBy("vec_id")
    placed, count = blocks(rows.agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), block)
    queries = placed.where("asks")
    # The few queries are copied to every block; the blocks only once for each slot of very many queries.
    slots = max(1, -(-queries.count() // QUERIES))
    slot = F.pmod(F.xxhash64("vec_id", F.lit(6)), F.lit(slots)).cast("int").alias("slot")
    asked = queries.select("vec_id", "vector", "dim", F.col("block").alias("home"), slot, to_each("block", count))
    held = placed.select("vec_id", "vector", "dim", "block", to_each("slot", slots))
    first = written(_searched(asked.where("block = home").withColumn("least", F.lit(None).cast("long")), held, k), "first-found")
    # A full list's last score is the least that other shards must reach.
    least = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    rest = asked.where("block != home").join(least.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
    found = _ranked(first.union(_searched(rest, held, k)), k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding."""
    return largest_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
