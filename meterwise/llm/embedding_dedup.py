"""Group embeddings whose cosine reaches a threshold, comparing all of them.

Vectors are quantised to 8-bit integers and compared tile by tile with matrix
products. Each vector knows how far its quantised form is from the original,
which bounds the error of every product. Only pairs that this bound leaves
open are computed again in double precision, so no link is lost or invented.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.common import components, written
from meterwise.llm.vectors import comparable, cosines, unit_rows

THRESHOLD = 0.9
#: Vectors in a block; a tile compares two blocks.
BLOCK = 8192
#: Rows of a tile that are multiplied at once.
STRIP = 512


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit rows as 8-bit integers, the scale of each row, and the norm of what rounding took away."""
    scale = np.abs(x).max(1) / 127
    q = np.rint(x / scale[:, None])
    return q.astype(np.int8), scale, np.linalg.norm(x - q * scale[:, None], axis=1)


def tile_links(ids: np.ndarray, x: np.ndarray, first: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of one tile: each vector's number of links, and a vector of the group that links put it in.

    ``first`` marks the rows of the first block, which are compared with the rest;
    if it marks all, the block is compared with itself.
    """
    q, scale, error = quantised(x)
    own = bool(first.all())
    a, b = np.flatnonzero(first), np.arange(len(x)) if own else np.flatnonzero(~first)
    links, label = np.zeros(len(x), np.int64), np.arange(len(x))
    # Sums of 8-bit products are whole numbers that single precision holds exactly for up to 1000 dimensions.
    kind = np.float32 if x.shape[1] <= 1000 else np.float64
    right = q[b].astype(kind).T
    for at in range(0, len(a), STRIP):
        rows = a[at : at + STRIP]
        near = (q[rows].astype(kind) @ right) * scale[rows, None].astype(kind) * scale[b].astype(kind)
        # |x.y - near| <= |x - x'| |y'| + |x| |y - y'|, with a little room for rounding.
        slack = (error[rows, None] * (1 + error[b]) + error[b] + 1e-5).astype(kind)
        linked = near >= threshold - slack
        i, j = np.nonzero(linked & (near < threshold + slack))
        for part in range(0, len(i), 1 << 17):
            k, m = i[part : part + (1 << 17)], j[part : part + (1 << 17)]
            linked[k, m] = cosines(x[rows[k]], x[b[m]]) >= threshold
        if own:
            linked[np.arange(len(rows)), np.searchsorted(b, rows)] = False
        links[rows] += linked.sum(1)
        if not own:
            links[b] += linked.sum(0)
        for k in np.flatnonzero(linked.any(1)):
            others = label[b[linked[k]]]
            others = np.unique(others[others != label[rows[k]]])
            if len(others):
                label[np.isin(label, others)] = label[rows[k]]
    return links, ids[label]


def near_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each vector's links and group: ``vec_id, n_links, component_id, kept``.

    ``embeddings`` has ``vec_id, embedding``. Two rows link when their cosine in
    double precision is at least ``threshold``; ``component_id`` is the smallest id
    reachable by links and ``kept`` marks the one vector that stays of each group.
    Vectors that are null, zero or hold null or non-finite components link with
    nothing, nor do vectors of different lengths. Repeated rows link with each
    other. Rows with a null id aren't compared and come back without a component.

    All pairs of blocks are compared, so work grows with the square of the rows,
    while a tile's memory is fixed. A tile reports one link per vector into its
    group, never the pairs, so large groups of copies stay small.
    """
    rows = embeddings.select("vec_id", "embedding")
    valid = rows.where(comparable(F.col("embedding")) & F.col("vec_id").isNotNull())
    blocks = max(1, -(-valid.count() // BLOCK))
    own = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(blocks)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    tiles = valid.select("vec_id", "embedding", own.alias("own"), others.alias("other")).select(
        "vec_id",
        "embedding",
        "own",
        F.size("embedding").alias("dim"),
        F.least("own", "other").alias("a"),
        F.greatest("own", "other").alias("b"),
    )

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        ids, first = tile["vec_id"].to_numpy(), tile["own"].to_numpy() == key[0].as_py()
        if first.all() and key[0] != key[1] or not first.any():  # one of the blocks is empty
            return pa.table({"vec_id": ids[:0], "links": ids[:0], "other": ids[:0]})
        links, other = tile_links(ids, unit_rows(tile["embedding"]), first, threshold)
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found], "other": other[found]})

    found = tiles.groupBy("a", "b", "dim").applyInArrow(compare, "vec_id long, links long, other long")
    found = written(found, "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(found.select("vec_id", "other")).withColumnRenamed("id", "vec_id")
    out = rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
