"""Embeddings as whole numbers, whose inner products are exact, and blocks of them that tasks compare."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.common import written

#: Vectors that one task searches, and queries that it searches them for, about.
BLOCK, QUERIES = 4096, 1 << 16
#: Largest whole component: products of up to 500 of them add up to a long.
LARGEST = float(1 << 27)


def whole(vector: Column, scale: float) -> Column:
    """Each component times ``scale``, rounded down in double precision; null for a vector that can't be scored.

    These are null vectors and those with null, non-finite or huge components
    (2**27 or more after scaling, whose products needn't fit a long).
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fine = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return F.when(fine, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Whole-number vectors of equal length as rows, in the fastest type that keeps their products exact."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    x = values.reshape(len(column), len(values) // max(1, len(column)))
    exact = x.shape[1] * float(np.abs(x).max(initial=0)) ** 2 < 1 << 53
    return x.astype(np.float64 if exact else np.int64)


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``x`` with ``y``, a vector or a matrix with vectors as columns."""
    if x.dtype != y.dtype:
        x, y = x.astype(np.int64), y.astype(np.int64)
    return x @ y


def blocks(vectors: DataFrame, size: int = BLOCK) -> tuple[DataFrame, int]:
    """Writes vectors dealt by id into blocks of about ``size``, as ``dim`` and ``block``; also their number."""
    vectors = written(vectors, "whole-vectors")
    count = max(1, -(-vectors.count() // size))
    own = F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(count)).cast("int")
    return vectors.withColumns({"dim": F.size("vector"), "block": own}), count


def to_each(name: str, count: int) -> Column:
    """A copy of the row for each of ``count`` numbers, which become the column ``name``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)


def meeting(asked: DataFrame, held: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], kind: str) -> DataFrame:
    """What ``find`` returns for the queries and the vectors that share ``dim, block, slot``."""
    keys = ["dim", "block", "slot"]
    held = held.toDF(*held.columns)  # columns of its own, as both sides can stem from one table
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(find, kind)
