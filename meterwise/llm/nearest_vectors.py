"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and that
graph is cut into balanced parts so that few links cross. A small classifier
learns which part a vector's neighbours lie in. It then places every vector
and sends each query to its most probable parts, where exact cosines rank all
candidates. How many parts a query visits is set on sample vectors that took no
part in training, so that the wanted recall is met.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.common import written
from meterwise.llm.vectors import comparable, cosines, unit_rows

#: Most vectors that the partition is learned from, and how many of them only test it.
SAMPLE, TESTED = 8000, 800
PARTS, NEIGHBOURS, HIDDEN = 32, 10, 128
#: Fewest vectors a part is learned from.
LEAST = 64
#: Share of the true neighbours that the visited parts must hold on the tested vectors.
RECALL = 0.97
#: Rows of a part, and queries, that meet in one task.
BLOCK, QUERIES = 8192, 2048


def nearest(x: np.ndarray, y: np.ndarray, k: int, skip_same: bool) -> np.ndarray:
    """For each row of x the k rows of y with the largest products, in any order."""
    out = []
    for at in range(0, len(x), 1024):
        near = x[at : at + 1024] @ y.T
        if skip_same:
            near[np.arange(len(near)), at + np.arange(len(near))] = -2
        out.append(np.argpartition(-near, min(k, near.shape[1]) - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 30, seed: int = 0) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size with few links between them.

    Starts from halves along random directions, split again and again; then
    vertices move, the largest gain first, to the part that holds most of their
    neighbours while it has room.
    """
    random = np.random.default_rng(seed)
    part = np.zeros(len(x), int)
    for _ in range(int(np.log2(parts))):
        new = np.empty_like(part)
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            rank = np.argsort(np.argsort(x[rows] @ random.normal(size=x.shape[1]), kind="stable"))
            new[rows] = 2 * p + (rank >= len(rows) / 2)
        part = new
    most = int(np.ceil(1.05 * len(x) / parts))
    back = np.repeat(np.arange(len(x)), graph.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (back, part[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), part[back]), 1)
        best, sizes = votes.argmax(1), np.bincount(part, minlength=parts)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[i]] < most:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if moved < len(x) / 1000:
            break
    return part


@dataclass
class Router:
    """A classifier with one hidden layer, from vectors to parts, and how many parts a query visits."""

    inner: np.ndarray
    outer: np.ndarray
    visits: int = 1

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.inner, 0) @ self.outer


def learn(x: np.ndarray, parts: int = PARTS, wanted: int = 5, recall: float = RECALL, seed: int = 0) -> Router:
    """Learn the parts of unit vectors and how to reach them."""
    random = np.random.default_rng(seed)
    x = x[random.permutation(len(x))]
    tested, x = x[: len(x) // 10][:TESTED], x[len(x) // 10 :]
    parts = min(parts, 1 << max(0, int(np.log2(max(1, len(x) // LEAST)))))
    if parts < 2 or not len(tested):
        return Router(np.zeros((x.shape[1], 1)), np.zeros((1, 1)))
    graph = nearest(x, x, NEIGHBOURS, True)
    part = balanced_parts(x, graph, parts, seed=seed)
    # What a vector should say: the parts of its neighbours and its own.
    truth = np.zeros((len(x), parts))
    np.add.at(truth, (np.repeat(np.arange(len(x)), NEIGHBOURS), part[graph.ravel()]), 0.5 / NEIGHBOURS)
    truth[np.arange(len(x)), part] += 0.5
    inner = random.normal(0, np.sqrt(2), (x.shape[1], HIDDEN))
    outer = random.normal(0, 0.1, (HIDDEN, parts))
    for epoch in range(30):
        rate = 0.5 * (1 - epoch / 30)
        order = random.permutation(len(x))
        for at in range(0, len(x), 128):
            rows = order[at : at + 128]
            hidden = np.maximum(x[rows] @ inner, 0)
            odds = hidden @ outer
            p = np.exp(odds - odds.max(1, keepdims=True))
            p = (p / p.sum(1, keepdims=True) - truth[rows]) / len(rows)
            back = (p @ outer.T) * (hidden > 0)
            outer -= rate * hidden.T @ p
            inner -= rate * x[rows].T @ back
    router = Router(inner, outer)
    # Visit as many parts as it takes to meet the wanted neighbours of vectors never seen.
    home = router.odds(x).argmax(1)
    rank = np.argsort(np.argsort(-router.odds(tested), axis=1), axis=1)
    places = np.take_along_axis(rank, home[nearest(tested, x, wanted, False)], axis=1)
    found = np.array([(places < v).mean() for v in range(1, parts + 1)])
    router.visits = int(np.argmax(found >= recall)) + 1 if found[-1] >= recall else parts
    return router


def search(embeddings: DataFrame, queries: DataFrame, k: int = 5, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest of ``embeddings`` to each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id, embedding``. A vector is no candidate for the query
    with its own id. ``score`` is the cosine in double precision; ties go to the
    smaller id. Queries with fewer candidates get all that were found. Only vectors
    with the same number of components are compared. Vectors that are null, zero or
    hold null or non-finite components take no part, nor do rows with a null id.
    Repeated rows count once. The result is approximate: a neighbour in a part
    that its query doesn't visit is missed.

    The parts of each vector length are learned on the driver from ``sample`` vectors
    at most; every row is then placed by tasks. A part that holds many rows is dealt over many
    tasks, each with its share of the rows and of the queries.
    """
    rows = embeddings.select("vec_id", "embedding").where(comparable(F.col("embedding")) & F.col("vec_id").isNotNull())
    asked = queries.select("vec_id", "embedding").where(comparable(F.col("embedding")) & F.col("vec_id").isNotNull())
    dim = F.size("embedding")
    lengths = {r["dim"]: r["count"] for r in rows.groupBy(dim.alias("dim")).count().collect()}
    kind = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return embeddings.sparkSession.createDataFrame([], kind)
    # Each length has its own router, and part numbers from its own first one on.
    routers, first = {}, 0
    for length, count in sorted(lengths.items()):
        router = Router(np.zeros((length, 1)), np.zeros((1, 1)))
        if count > 2 * LEAST:  # fewer make one part
            drawn = rows.where(dim == length).orderBy(F.xxhash64("vec_id", F.lit(11)), "vec_id").limit(sample)
            x = np.stack(drawn.toPandas()["embedding"]).astype(np.float64)
            router = learn(x / np.linalg.norm(x, axis=1, keepdims=True), wanted=k)
        routers[length] = first, router
        first += router.outer.shape[1]

    def parts(home: bool):
        @F.arrow_udf("array<int>")
        def route(vectors: pa.Array) -> pa.Array:
            size = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
            out = [[]] * len(vectors)  # no parts for a length that only queries have
            for length in np.unique(size):
                if length in routers:
                    first, router = routers[length]
                    at = np.flatnonzero(size == length)
                    order = np.argsort(-router.odds(unit_rows(vectors.take(pa.array(at)))), axis=1, kind="stable")
                    for i, best in zip(at, order[:, : 1 if home else router.visits].astype(np.int32) + first, strict=True):
                        out[i] = best
            return pa.array(out, pa.list_(pa.int32()))

        return route("embedding")

    placed = written(rows.dropDuplicates(["vec_id"]).select("*", parts(True)[0].alias("part")), "placed")
    sizes = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}  # one row per part
    deals = F.array(*[F.lit(max(1, -(-sizes.get(p, 0) // BLOCK))) for p in range(max(sizes) + 1)])
    asked = written(asked.dropDuplicates(["vec_id"]).select("*", parts(False).alias("parts")), "asked")
    slots = max(1, -(-asked.count() // QUERIES))
    slot = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(slots)).cast("int").alias("slot")
    dealt = F.get(deals, F.col("part"))
    block = F.pmod(F.xxhash64("vec_id", F.lit(2)), dealt).cast("int").alias("block")
    # A query meets every block of its parts, and a block every slot of queries.
    left = (
        asked.select("vec_id", "embedding", F.explode("parts").alias("part"), slot, F.lit(True).alias("asks"))
        .where(dealt.isNotNull())
        .select("*", F.explode(F.sequence(F.lit(0), dealt - 1)).alias("block"))
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")
    right = placed.select("vec_id", "embedding", "part", every, F.lit(False).alias("asks"), block)

    def rank(tile: pa.Table) -> pa.Table:
        asks = tile["asks"].to_numpy()
        ids, x = tile["vec_id"].to_numpy(), unit_rows(tile["embedding"])
        q, c = np.flatnonzero(asks), np.flatnonzero(~asks)
        found = [], [], []
        for at in range(0, len(q) if len(c) else 0, 256):
            near = x[q[at : at + 256]] @ x[c].T
            near[ids[q[at : at + 256], None] == ids[c]] = -2
            least = -np.partition(-near, min(k, len(c)) - 1, axis=1)[:, min(k, len(c)) - 1] - 1e-9
            for i, row, low in zip(q[at : at + 256], near, least, strict=True):
                j = c[np.flatnonzero((row >= low) & (row > -2))]
                score = cosines(np.broadcast_to(x[i], (len(j), x.shape[1])), x[j])
                best = np.lexsort((ids[j], -score))[:k]
                for column, values in zip(found, (np.full(len(best), ids[i]), ids[j][best], score[best]), strict=True):
                    column.append(values)
        columns = [np.concatenate(f) if f else np.zeros(0, t) for f, t in zip(found, (int, int, float), strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    tiles = left.unionByName(right).groupBy("part", "block", "slot")
    near = tiles.applyInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def recall(found: pd.DataFrame, true: pd.DataFrame) -> float:
    """Share of the true ``query_id, vec_id`` pairs that were found."""
    return len(true.merge(found, on=["query_id", "vec_id"])) / max(1, len(true))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search(rows, rows.where("vec_id % 50 = 0"))
