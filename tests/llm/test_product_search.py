"""Searches by exact inner products against brute force, on small made-up vectors with odd ones among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.llm.exact_search import BoxTree, largest_products, search_tree
from meterwise.llm.hard_negatives import hard_negatives, spanning_tree, walk

KIND = "vec_id long, label int, embedding array<float>, rank int, score string"


def made_up_vectors(n=260, dim=6):
    """Clustered vectors with copies, ties, repeated rows, other lengths, and ones that take no part."""
    r = np.random.default_rng(5)
    centres = r.normal(size=(8, dim))
    x = centres[r.integers(0, 8, n)] + r.normal(size=(n, dim)) * 0.2
    x[60:100] = x[60]
    rows = [(i, int(r.integers(0, 3)), [float(np.float32(v)) for v in x[i]], i, "x") for i in range(n)]
    rows += [(1000, 0, None, 0, "x"), (1001, 0, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0, "x"), (1010, 1, [], 0, "x")]
    rows += [(1020, 1, [float("nan")] * dim, 0, "x"), (1030, 1, [float("inf")] * dim, 0, "x"), (1040, 2, [0.0] * dim, 0, "x")]
    rows += [(1050 + i, i % 2, [1.0, float(i)], 0, "x") for i in range(6)]
    rows += [(None, 1, [1.0] * dim, 0, "x"), (1100, None, [1.0] * dim, 0, "x"), rows[20], rows[20]]
    return rows


def whole(rows, scale, with_label):
    """The vectors that take part, by id, as whole numbers."""
    out = {}
    for i, label, v, *_ in rows:
        if i is not None and v is not None and None not in v and np.isfinite(v).all() and (label is not None or not with_label):
            out[i] = label, np.floor(np.array(v, np.float64) * scale).astype(int)
    return out


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up_vectors(), KIND).repartition(4)


@pytest.mark.parametrize("block", [50, 4096])
def test_largest_products(table, block):
    vectors = whole(made_up_vectors(), 1024, False)
    want = []
    for q, (_, x) in vectors.items():
        if q % 10 == 0:
            near = sorted((-int(x @ y), i) for i, (_, y) in vectors.items() if i != q and len(y) == len(x))
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(near[:7], 1)]
    found = largest_products(table, F.col("vec_id") % 10 == 0, k=7, block=block)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_search_of_a_tree_skips_boxes_that_cannot_win():
    r = np.random.default_rng(1)
    x = np.vstack([r.normal(c, 0.01, (200, 4)) for c in (-5, 0, 5)]) * 100 // 1
    tree = BoxTree(x, leaf=20)
    query = x[-1]
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            seen.extend(np.arange(len(x))[np.asarray(key)].tolist())
            return np.asarray(self)[key]

    ids, score = search_tree(x.view(Watched), np.arange(len(x)), tree, query, 599, tree.bounds(query[None])[0], 5, None)
    want = sorted((-int(x[i] @ query), i) for i in range(599))[:5]
    assert list(zip((-score).tolist(), ids.tolist(), strict=True)) == want
    assert len(set(seen)) < 250


@pytest.mark.parametrize(("block", "tree"), [(60, 4), (4096, 512)])
def test_hard_negatives(table, block, tree):
    vectors = whole(made_up_vectors(), 256, True)
    want = []
    for a, (label, x) in vectors.items():
        if a % 10 == 0:
            scored = sorted((-int(x @ y), i, l) for i, (l, y) in vectors.items() if i != a and len(y) == len(x))
            for ps, p, _ in [s for s in scored if s[2] == label][:5]:
                fits = [(i, -ns) for ns, i, l in scored if l != label and 80 * -ps <= 100 * -ns <= 100 * -ps]
                want += [(a, p, rank, i, -ps, ns) for rank, (i, ns) in enumerate(fits[:5], 1)]
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, block=block, tree=tree)
    assert len(want) > 50
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_a_parents_scores_spare_candidates():
    r = np.random.default_rng(2)
    x = np.vstack([r.normal(c, 0.01, (300, 4)) for c in (1, 5)]) * 100 // 1
    anchors = x[-40:]
    order, parent, edge = spanning_tree(anchors)
    assert parent[0] == -1 and all(p < i for i, p in enumerate(parent))
    least = 90 * int(x[-1] @ x[-1]) // 100
    scored = []
    for i, (rows, score) in zip(order, walk(anchors[order], parent, edge, x, lambda _, low, high: high >= least), strict=True):
        assert np.array_equal(rows[score >= least], np.flatnonzero(x @ anchors[i] >= least))
        scored.append(len(rows))
    assert max(scored[1:]) <= 300


def test_empty_tables_and_other_lengths(spark, table):
    empty = spark.createDataFrame([], KIND)
    assert largest_products(empty, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(table.where("label = 1"), F.col("vec_id") % 10 == 0).count() == 0
