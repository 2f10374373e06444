"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores of anchors that lie close together are close, too: by the Cauchy-Schwarz
inequality, a candidate's score at one anchor differs from that at another by at
most the distance of the anchors times the candidate's norm. Anchors are linked
by minimum spanning trees. Walking down a tree, a parent's scores bound those of
its children, and only candidates whose bounds overlap the wanted window are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.common import written
from meterwise.llm.integer_vectors import BLOCK, QUERIES, blocks, matrix, meeting, products, to_each, whole

#: Anchors of one spanning tree, about.
TREE = 512
#: Components whose signs sort the anchors, so that a tree holds similar ones.
SIGNS = 16


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree of the rows: their order, parents first, each one's parent's place, and the edge's length.

    The first row of the order has no parent (-1).
    """
    x = x.astype(np.float64)
    squares = np.einsum("ij,ij->i", x, x)
    near, by = np.full(len(x), np.inf), np.full(len(x), -1)
    order, parent, at = np.zeros(len(x), int), np.full(len(x), -1), 0
    free = np.ones(len(x), bool)
    for place in range(len(x)):
        order[place], parent[place], free[at] = at, by[at], False
        away = squares + squares[at] - 2 * (x @ x[at])
        closer = free & (away < near)
        near[closer], by[closer] = away[closer], place
        at = int(np.where(free, near, np.inf).argmin())
    edge = np.linalg.norm(x[order] - x[order[parent]], axis=1)
    edge[:1] = 0
    return order, parent, edge


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One spanning tree for each vector length in a range of anchors."""
    found = list(batches)
    if not found:
        return
    anchors = pa.Table.from_batches(found)
    dims = anchors["dim"].to_numpy()
    for dim in np.unique(dims):
        rows = anchors.filter(pa.array(dims == dim)).combine_chunks()
        order, parent, edge = spanning_tree(matrix(rows["vector"]))
        rows = rows.take(pa.array(order))
        tree = np.full(len(order), rows["vec_id"][0].as_py())
        for name, column in (("tree", tree), ("place", np.arange(len(order))), ("parent", parent), ("edge", edge)):
            rows = rows.append_column(name, pa.array(column))
        yield from rows.to_batches()


def walk(
    anchors: np.ndarray, parents: list[int], edges: list[float], x: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each anchor of a tree, the candidates that ``wanted`` picks by their bounds, and their exact scores.

    ``wanted`` gets the anchor's place and the lowest and highest score that each row of
    ``x`` can have there, and returns a mask of rows.
    """
    norms = np.linalg.norm(x.astype(np.float64), axis=1)
    bounds: list[tuple[np.ndarray, np.ndarray]] = []
    for place, (anchor, parent, edge) in enumerate(zip(anchors, parents, edges, strict=True)):
        # A little room for rounding.
        reach = np.linalg.norm(anchor.astype(np.float64)) * norms * (1 + 1e-9) + 1
        low, high = -reach, reach
        if parent >= 0:
            slack = edge * norms * (1 + 1e-9) + 1
            low = np.maximum(low, bounds[parent][0] - slack)
            high = np.minimum(high, bounds[parent][1] + slack)
        rows = np.flatnonzero(wanted(place, low, high))
        if 4 * len(rows) > len(x):  # scoring all is cheaper than picking rows, and gives tighter bounds
            score = products(x, anchor)
            low = high = score
            score = score[rows]
        else:
            score = products(x[rows], anchor)
            low[rows] = high[rows] = score
        bounds.append((low, high))
        yield rows, score.astype(np.int64)


def _best(rows: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    return np.lexsort((ids[rows], -score))[:k]


def _met(anchors: DataFrame, held: DataFrame, look: Callable, kind: str) -> DataFrame:
    """What ``look`` finds for each tree of anchors in each block: the rows of ``kind``."""

    def find(asked: pa.Table, vectors: pa.Table) -> pa.Table:
        names = [c.split()[0] for c in kind.split(", ")]
        found: list[tuple[np.ndarray, ...]] = []
        if asked.num_rows and vectors.num_rows:
            asked = asked.sort_by([("tree", "ascending"), ("place", "ascending")]).combine_chunks()
            x, ids, labels = matrix(vectors["vector"]), vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            for _, places in groupby(range(asked.num_rows), asked["tree"].to_pylist().__getitem__):
                places = list(places)
                found += look(asked.slice(places[0], len(places)), x, ids, labels)
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * len(names)
        return pa.table(columns, names)

    return meeting(anchors, held, find, kind)


def hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: float = 256,
    block: int = BLOCK,
    tree: int = TREE,
) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id, label, embedding``; ``anchors`` marks the rows that are
    anchors. Components are multiplied by ``scale`` and rounded down; a score is the whole
    inner product with the anchor. An anchor's positives are the ``positives`` highest-scoring
    other rows of its label. The negatives of a positive are the ``negatives``
    highest-scoring rows of other labels whose score is between ``window`` percent
    of the positive's. Ties go to the smaller id; where fewer rows fit, all are
    returned. A negative positive score has no window and gives no row.

    Only vectors of equal length are compared. Rows with a null id or label, and
    vectors that are null or hold null, non-finite or huge components, take no part.
    Rows that repeat an id count once, as the smallest of their labels and vectors.
    """
    vector = whole(F.col("embedding"), scale).alias("vector")
    rows = embeddings.select("vec_id", F.col("label").cast("long"), vector, F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("anchor").alias("anchor"))
    placed, count = blocks(rows.select("vec_id", "row.*", "anchor"), block)
    chosen = placed.where("anchor")
    total = chosen.count()
    slots = max(1, -(-total // QUERIES))
    signs = F.transform(F.slice("vector", 1, SIGNS), lambda x: x < 0)
    trees = written(
        chosen.select("vec_id", "label", "vector", "dim")
        .repartitionByRange(max(1, -(-total // tree)), "dim", signs, "vec_id")
        .mapInArrow(_trees, "vec_id long, label long, vector array<int>, dim int, tree long, place long, parent long, edge double"),
        "anchor-trees",
    )
    slot = F.pmod(F.xxhash64("tree", F.lit(7)), F.lit(slots)).cast("int").alias("slot")
    asked = trees.select("*", slot, to_each("block", count))
    held = placed.select("vec_id", "label", "vector", "dim", "block", to_each("slot", slots))

    def same_label(part: pa.Table, x: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        own, label = part["vec_id"].to_numpy(), part["label"].to_numpy()

        def wanted(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            fits = (labels == label[place]) & (ids != own[place])
            if fits.sum() > positives:  # at least so many reach the last of the highest lower bounds
                fits &= high >= np.partition(low[fits], -positives)[-positives]
            return fits

        for i, (near, score) in enumerate(walk(*_tree(part), x, wanted)):
            top = _best(near, score, ids, positives)
            yield np.full(len(top), own[i]), ids[near[top]], score[top]

    found = _met(asked, held, same_label, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    found = written(found, "positives")
    scores = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("scores")
    )

    def other_labels(part: pa.Table, x: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        own, label = part["vec_id"].to_numpy(), part["label"].to_numpy()
        # Whole scores from the first bound to the second lie in the window.
        windows = [[(-(-window[0] * s // 100), window[1] * s // 100) for s in row] for row in part["scores"].to_pylist()]

        def wanted(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            least, most = min(a for a, _ in windows[place]), max(b for _, b in windows[place])
            return (labels != label[place]) & (high >= least) & (low <= most)

        for i, (near, score) in enumerate(walk(*_tree(part), x, wanted)):
            for place, (least, most) in enumerate(windows[i], 1):
                fits = np.flatnonzero((score >= least) & (score <= most))
                top = fits[_best(near[fits], score[fits], ids, negatives)]
                yield np.full(len(top), own[i]), np.full(len(top), place), ids[near[top]], score[top]

    # Anchors without a positive stay in their tree, with a window that nothing fits.
    with_scores = trees.join(scores, "vec_id", "left").withColumn("scores", F.coalesce("scores", F.array(F.lit(-1).cast("long"))))
    asked = written(with_scores, "anchor-windows").select("*", slot, to_each("block", count))
    near = _met(asked, held, other_labels, "anchor_id long, place long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return near.join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _tree(part: pa.Table) -> tuple[np.ndarray, list[int], list[float]]:
    """A tree's anchors in order, each one's parent and the length of the edge to it."""
    return matrix(part["vector"]), part["parent"].to_pylist(), part["edge"].to_pylist()
