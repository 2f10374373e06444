"""Group documents whose word n-grams overlap, by the Jaccard similarity of their sets.

Two sets can only be similar if they share some of their first members in a
common order; the rare ones come first in this order, so that few documents
meet. Each document lengthens this prefix as far as it lowers the estimated cost
of its candidates: with every member more, pairs must share one more before they
are verified. The estimate comes from a table of hashed counts over all documents.

Groups need no list of all pairs. Documents that share a member are first
compared with a few of them, then with more, which joins most copies at once;
only documents that are still apart when such rounds find little are paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.common import (
    components,
    documents,
    few_rows,
    mixed,
    span_hashes,
    sums_before,
    text_blocks,
    words,
    written,
)

WORDS = 5
#: Two sets are similar if 100 times their intersection is at least this times their union.
PERCENT = 75
#: Most shared members that a pair may need.
MATCHES = 4
#: Hashed counters, and how many of them are added up together.
SLOTS, CHUNK = 1 << 20, 1 << 12
#: Documents per member that all others are compared with: in the first round, in the second, and how they grow from there.
HUBS, MORE_HUBS, GROWTH = 4, 64, 8
#: Rounds go on while at least one in this many compared pairs is similar.
WORTH = 50
#: Members before one that tell whether it is the first that two documents share.
BEFORE = 4
_FACTORS = mixed(np.arange(1, WORDS + 2, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams of lower-cased words, as sorted 64-bit hashes.

    A text with fewer words has one member, its whole sequence; one without words has none.
    """
    for _, data, offsets in text_blocks(texts):
        starts, ends, rows = words(data, offsets)
        h = span_hashes(sums_before(data, lower=True), starts, ends)
        grams = np.zeros(max(0, len(h) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            grams += h[k : k + len(grams)] * _FACTORS[k]
        grams = mixed(grams)
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            if b - a >= WORDS:
                yield np.unique(grams[a : b - WORDS + 1])
            elif b > a:
                yield mixed((h[a:b] * _FACTORS[: b - a]).sum(keepdims=True) + _FACTORS[WORDS:] * np.uint64(b - a))
            else:
                yield h[:0]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size and a hash of the set; at the end, the task's hashed counts."""
    counts = np.zeros(SLOTS, np.int64)
    names = ["doc_id", "n", "a", "b", "chunk", "counts"]
    for batch in few_rows(batches):
        rows = np.zeros((3, batch.num_rows), np.int64)
        for i, members in enumerate(shingle_sets(batch.column(1))):
            np.add.at(counts, members >> np.uint64(44), 1)
            rows[:, i] = len(members), members.sum().view(np.int64), mixed(members).sum().view(np.int64)
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, rows), pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int64()))], names
        )
    chunks = np.arange(SLOTS // CHUNK, dtype=np.int32)
    none = pa.nulls(len(chunks), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [none, none, none, none, pa.array(chunks), pa.array(list(counts.reshape(-1, CHUNK)))], names
    )


def _counts(summaries: DataFrame) -> np.ndarray:
    """All tasks' hashed counts added up; as many numbers for any input."""

    def add(part: pa.Table) -> pa.Table:
        total = np.sum(part["counts"].combine_chunks().flatten().to_numpy().reshape(-1, CHUNK), axis=0)
        return pa.table({"chunk": part["chunk"][:1], "counts": pa.array([total])})

    chunks = summaries.where("chunk is not null").select("chunk", "counts").groupBy("chunk")
    found = chunks.applyInArrow(add, "chunk int, counts array<long>").toPandas().sort_values("chunk")
    return np.concatenate(found["counts"].tolist()).astype(np.float32) if len(found) else np.ones(SLOTS, np.float32)


def prefix(members: np.ndarray, counts: np.ndarray, usual: float) -> tuple[np.ndarray, int]:
    """The members by which a set is found, and how many of them a similar set must share.

    Members are ordered by how far their count exceeds the usual one, in powers of
    two, then by hash. Counts stray by about the root of the usual one, so what is
    taken for rare is in no more documents than some multiple of that root, and
    pairs of them grow in proportion to the input.
    """
    often = counts[members >> np.uint64(44)]
    excess = np.maximum(often - usual, 0) / (4 * np.sqrt(usual))
    order = np.argsort(np.frexp(excess)[1].clip(0), kind="stable")
    least = -(-len(members) * PERCENT // 100)  # what any similar set shares with this one
    first = len(members) - least
    most = min(MATCHES, least)
    # Each member costs the documents that have it; fewer of them remain to verify the more must be shared.
    costs = np.cumsum(often[order])[first : first + most] * (1 + 8 / np.arange(1, most + 1))
    need = int(costs.argmin()) + 1
    return members[order[: first + need]], need


def _members(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """One row per member of each document's prefix: ``member, doc_id, n, need, place``."""
    usual = max(1.0, float(np.median(counts)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found, sizes, rows, needs, lengths = [], [], [], [], []
            for i, members in enumerate(shingle_sets(batch.column(1))):
                if len(members):
                    first, need = prefix(members, counts, usual)
                    for column, value in zip(
                        (found, sizes, rows, needs, lengths), (first, len(members), i, need, len(first)), strict=True
                    ):
                        column.append(value)
            if found:
                ends = np.cumsum(lengths)
                place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
                arrays = [
                    pa.array(np.concatenate(found).view(np.int64)),
                    pa.array(np.repeat(batch.column(0).to_numpy()[rows], lengths)),
                    *(pa.array(np.repeat(x, lengths).astype(np.int32)) for x in (sizes, needs)),
                    pa.array(place.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["member", "doc_id", "n", "need", "place"])

    return docs.mapInArrow(find, "member long, doc_id long, n int, need int, place int")


def _sets(docs: DataFrame) -> DataFrame:
    """Whole sets: ``doc_id, members``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sets = [members.view(np.int64) for members in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "members"])

    return docs.mapInArrow(find, "doc_id long, members array<long>")


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs ``x, y`` whose sets are similar; only their documents are read again."""
    ids = written(pairs.select("x").union(pairs.select("y")).distinct().withColumnRenamed("x", "doc_id"), "paired")
    sets = written(_sets(docs.join(ids, "doc_id", "left_semi")), "sets")
    left = sets.select(F.col("doc_id").alias("x"), F.col("members").alias("xs"))
    right = sets.select(F.col("doc_id").alias("y"), F.col("members").alias("ys"))
    both = F.size(F.array_intersect("xs", "ys"))
    union = F.size("xs") + F.size("ys") - both
    found = pairs.join(left, "x").join(right, "y").where(100 * both >= PERCENT * union)
    return written(found.select("x", "y"), "similar")


def _candidates(pairs: DataFrame) -> DataFrame:
    """Pairs of rows ``one, two`` for the same member: the documents that share enough of them.

    Before the first members that two similar sets share, each has only members
    that the other lacks, and few of those: later ones needn't be looked at.
    """
    n, m = F.col("one.n"), F.col("two.n")
    need = F.least("one.need", "two.need")
    both = F.ceil((n + m) * PERCENT / (100 + PERCENT))  # what similar sets of these sizes share
    return (
        pairs.where("one.group != two.group")
        .where(F.least(n - F.col("one.place"), m - F.col("two.place")) > both - need)
        .groupBy(F.least("one.doc_id", "two.doc_id").alias("x"), F.greatest("one.doc_id", "two.doc_id").alias("y"))
        .agg(F.count("*").alias("same"), F.min(need).alias("need"))
        .where("same >= need")
        .select("x", "y")
    )


def _first_shared(rows: DataFrame, hubs: int | None = None) -> DataFrame:
    """Pairs ``x, y`` of documents in different groups that can be similar by the members they share.

    Near copies share most of their prefixes, and each shared member would give
    the pair again. So every row knows the members shortly before it, and a
    pair that shares one of these is left to that member's row. The first member
    that two documents share has none before it, so no pair is lost. Documents
    whose id has several texts keep all their rows. ``rows`` has the number of ``docs`` of
    each member; with ``hubs``, only about so many of them meet all others.
    """
    order = Window.partitionBy("doc_id").orderBy("place")
    before = F.array_compact(F.array(*[F.lag("member", k).over(order) for k in range(1, BEFORE + 1)]))
    before = F.when(F.col("several"), F.slice(before, 1, 0)).otherwise(before).alias("before")
    one = rows.select("member", "docs", F.struct("doc_id", "n", "place", "group", before).alias("one"))
    n, m = F.col("one.n"), F.col("two.n")
    both = F.ceil((n + m) * PERCENT / (100 + PERCENT))
    two = one.select("member", F.col("one").alias("two"))
    if hubs:
        two = one.where(F.pmod(F.xxhash64("one.doc_id", F.lit(hubs)), "docs") < hubs).select("member", F.col("one").alias("two"))
    pairs = one.join(two, "member").where("one.group != two.group")
    if not hubs:
        pairs = pairs.where("one.doc_id < two.doc_id")
    first = pairs.where(F.least(n - F.col("one.place"), m - F.col("two.place")) >= both)
    met = first.where(~F.arrays_overlap("one.before", "two.before"))
    met = met.select(F.least("one.doc_id", "two.doc_id").alias("x"), F.greatest("one.doc_id", "two.doc_id").alias("y")).distinct()
    # Of these, the pairs that share as many members as their prefixes call for.
    prefixes = rows.groupBy("doc_id").agg(F.collect_set("member").alias("members"), F.min("need").alias("need"))
    left, right = prefixes.toDF("x", "xs", "x_need"), prefixes.toDF("y", "ys", "y_need")
    enough = F.size(F.array_intersect("xs", "ys")) >= F.least("x_need", "y_need")
    return met.join(left, "x").join(right, "y").where(enough).select("x", "y")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Each document's set size and group: ``doc_id, n_shingles, component_id``.

    ``docs`` has ``doc_id, text``. Words are runs of anything but ASCII white space,
    with A to Z lower-cased. ``component_id`` is the smallest id that links of
    similar sets reach. Null and empty texts, and texts without words, have an
    empty set and link with nothing. Rows that share an id are one document in
    the groups. Rows with a null id aren't compared and come back without a group.

    Nothing is capped: documents with equal sets are one from the start, and all
    other pairs that share enough of their prefixes are verified unless links
    found before already join them.
    """
    docs = docs.select("doc_id", "text")
    summaries = written(
        docs.mapInArrow(_summaries, "doc_id long, n long, a long, b long, chunk int, counts array<long>"), "set-sizes"
    )
    counts = _counts(summaries)
    sizes = summaries.where("chunk is null")
    full = sizes.where("n > 0 and doc_id is not null")
    equal = full.groupBy("n", "a", "b").agg(F.min("doc_id").alias("first"))
    copies = full.join(equal, ["n", "a", "b"]).select("doc_id", "first")
    known = docs.where("doc_id is not null")
    members = _members(known, counts)
    shared = members.groupBy("member").agg(F.count("*").alias("docs")).where("docs > 1").select("member")
    texts = copies.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("first")).alias("own"), (F.count("*") > 1).alias("several"))
    found = written(members.join(shared, "member").join(texts.where("own").drop("own"), "doc_id"), "shared-members")
    near, hubs = None, HUBS
    while True:
        rows = found.withColumn("group", F.col("doc_id"))
        if near is not None:
            groups = components(near).withColumnRenamed("id", "doc_id")
            rows = found.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id"))
        row = F.struct("doc_id", "n", "need", "place", "group")
        # What is left: members whose documents are in more than one group.
        few = [F.min_by(row, F.xxhash64("doc_id", F.lit(k))) for k in range(HUBS if near is None else 0)]
        apart = written(
            rows.groupBy("member")
            .agg(F.count("*").alias("docs"), F.min("group").alias("low"), F.max("group").alias("high"), F.array(*few).alias("hubs"))
            .where("low != high")
            .select("member", "docs", F.array_distinct("hubs").alias("hubs")),
            "apart",
        )
        if near is None:
            # The same few documents stand for many members, and meet all others there.
            one = rows.select("member", row.alias("one")).join(apart, "member")
            candidates = _candidates(one.select("member", "one", F.explode("hubs").alias("two")))
        else:
            most = apart.agg(F.max("docs")).first()[0] or 0
            candidates = _first_shared(rows.join(apart.select("member", "docs"), "member"), hubs if hubs < most else None)
        tried = written(candidates, "pairs")
        new = _similar(tried, known)
        if near is None:
            near, hubs = new, MORE_HUBS  # a second round always follows
            continue
        near = near.union(new)
        if hubs >= most:  # all pairs were compared
            break
        # What is still apart when a round finds little mostly belongs apart.
        hubs = hubs * GROWTH if WORTH * new.count() >= tried.count() else most
    links = copies.where("doc_id != first").select(F.col("doc_id").alias("x"), F.col("first").alias("y"))
    groups = components(links.union(near)).withColumnRenamed("id", "doc_id")
    return sizes.join(groups, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word sequences."""
    return similar_documents(documents(spark, folder))
