"""Helpers shared by the corpus operators: written stages, links to components, text as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.session import new_run_folder

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\v\f\r"
#: Documents whose remainder is 0 are held out of every training sample.
FOLDS = 5


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a stage to the cluster's shared folder and read it back.

    This cuts the lineage: later stages survive a lost executor by reading the
    files again, and nothing upstream runs twice.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """The connected components of an undirected graph, as ``(id, component)``.

    ``links`` has two columns of ids, in any order, repeats allowed. Each id
    that occurs gets the smallest id it can reach. Every round points all
    neighbours of an id at the smallest of them, first towards larger ids and
    then towards smaller ones, so that paths shorten by half or more; a hub
    spreads over its neighbours' keys instead of growing. Each round is written
    to the shared folder. Null ends are ignored; an empty table gives an empty one.
    """
    a, b = links.columns[:2]
    edges = written(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct(),
        "edges",
    )
    state = None
    for _ in range(rounds):
        # Larger neighbours of each id point at the smallest id around it.
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        )
        # Smaller neighbours of each id, and the id itself, point at the smallest of them.
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        near = large.join(least, "hi")
        edges = written(
            near.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .where("hi != lo")
            .union(least.select("hi", F.col("m").alias("lo")))
            .distinct(),
            "edges",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"the components did not settle in {rounds} rounds")
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(roots)


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made from a batch stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_blocks(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A text column's UTF-8 bytes in runs of whole rows.

    Yields the first row's index, the bytes and the rows' offsets in them. A run
    ends before it exceeds ``most`` bytes, so that arrays made from it stay
    small; a longer text is a run of its own. Null texts count as empty.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, at, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(at, kind)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, kind)
    at = at.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x5851F42D4C957F2D
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo 2**64; kept for the next call."""
    if base not in _POWERS or len(_POWERS[base]) <= n:
        out = np.full(max(n, 1 << 20) + 1, base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base]


def sums_before(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial sums of bytes, from which ``span_hashes`` takes any span's hash."""
    table = _BYTE[_LOWER] if lower else _BYTE
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(_BASE, len(data))[: len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans' bytes, the same wherever a span stands."""
    inverse = powers(pow(_BASE, -1, 1 << 64), len(sums))
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """``span_hashes`` of the ``size`` bytes from every place on where so many are left."""
    sums, n = sums_before(data), len(data) - size + 1
    return mixed((sums[size:] - sums[:n]) * powers(pow(_BASE, -1, 1 << 64), n)[:n])


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each row's first word (one entry more than rows)."""
    inner = ~_IS_SPACE[data]
    first = inner.copy()
    first[1:] &= ~inner[:-1]
    last = inner.copy()
    last[:-1] &= ~inner[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inner[edges]
    last[edges - 1] = inner[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values between one offset and the next; empty rows give 0."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0, dtype=np.float64)
    return out
