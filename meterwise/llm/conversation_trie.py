"""The tree of shared beginnings of conversations, and what storing each only once would save.

Conversations that start with the same turns share a node for each of these
turns. They are sorted and cut into ranges, and every range builds a ternary
search tree over its turns. Only the nodes on the way to a range's first and last
conversation can also occur in other ranges. These ways are small tables of
their own, merged the same way until one range holds them all; every other node
is complete where it was built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.common import written

#: Conversations in one range, about.
SHARD = 8192
COUNTS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = [*COUNTS, "ends_sha256"]
#: What is known so far of a node on a way: its depth, then sums over what is complete below it.
SUMS = ["depth", "members", "least", "children", "leaves", "saved"]
SUMS_KIND = f"array<struct<{', '.join(f'{x}: long' for x in SUMS)}>>"
#: Rows that a range gives: its complete nodes, the ways to its ends, and the ids that end on these.
BUILT = (
    f"kind string, shard long, {', '.join(f'{x} long' for x in COUNTS)}, ends_sha256 string, name binary, "
    f"parent binary, ids string, names array<binary>, codes array<long>, chars array<long>, sums {SUMS_KIND}"
)
NONE = sha256(b"").hexdigest()


def coded_turns(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in order, as ``conv_id, turns``.

    ``conversations`` has ``conv_id, turn, role, text``. A turn becomes two hashes of
    its role and text, which tell turns apart, and its number of code points. Null
    roles and texts count as empty. A null turn number comes first; turns with the
    same number are ordered by role and text. Rows with a null id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = (
        conversations.where("conv_id is not null")
        .select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .select(
            "conv_id",
            F.row_number().over(order).alias("place"),
            F.xxhash64("role", "text").alias("a"),
            F.xxhash64(F.lit(1), "text", "role").alias("b"),
            F.char_length("text").cast("long").alias("chars"),
        )
    )
    turns = F.sort_array(F.collect_list(F.struct("place", "a", "b", "chars")))
    return placed.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["a"], t["b"], t["chars"])).alias("turns"))


class SearchTree:
    """A ternary search tree over numbered turns. Node 0 is the root, which has no turn.

    ``same`` leads from a node to one of its children; ``low`` and ``high`` lead from
    there to the children with smaller and larger turns.
    """

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [0], [0]
        self.low, self.same, self.high = [0], [0], [0]

    def _new(self, turn: int, parent: int) -> int:
        for column, value in (
            (self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1),
            (self.low, 0), (self.same, 0), (self.high, 0),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> list[int]:
        """The nodes from the root to the last of the turns, made where they are missing."""
        way = [0]
        for turn in turns:
            links, at = self.same, way[-1]
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.low if turn < self.turn[at] else self.high
            if not links[at]:
                links[at] = self._new(turn, way[-1])
            way.append(links[at])
        return way


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves: a search tree filled so is balanced."""
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += [(a, middle), (middle + 1, b)]


def _rows(schema: pa.Schema, **columns: object) -> pa.RecordBatch:
    """A batch with the given columns; all others are null."""
    n = len(next(iter(columns.values())))
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _build(batches: Iterator[pa.RecordBatch], level: int, last: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One range's nodes, its first and last way, and the conversations that end on these."""
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    ways = pa.Table.from_batches(rows).combine_chunks()
    ids = ways["conv_id"].to_numpy()
    codes, chars, sums = (ways[c].chunk(0) for c in ("codes", "chars", "sums"))
    # Turns get numbers that keep their order, so that the sorted ways stay sorted.
    pairs = codes.flatten().to_numpy().reshape(-1, 2)
    known, turns = np.unique(pairs, axis=0, return_inverse=True)
    turns = turns.ravel()
    at = np.append(0, np.cumsum(chars.value_lengths().to_numpy(zero_copy_only=False)))
    lengths = np.zeros(len(known), np.int64)
    lengths[turns] = chars.flatten().to_numpy()
    seqs = [turns[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]
    distinct = [i for i in range(len(seqs)) if i == 0 or seqs[i] != seqs[i - 1]]
    which = np.searchsorted(distinct, np.arange(len(seqs)), "right") - 1
    tree, found = SearchTree(), [[]] * len(distinct)
    for i in medians_first(len(distinct)):
        found[i] = tree.insert(seqs[distinct[i]])

    # What the ways bring along goes to their nodes.
    size = len(tree.turn)
    part = sums.flatten()
    rows = np.repeat(which, sums.value_lengths().to_numpy(zero_copy_only=False))
    depth, *brought = (part.field(x).to_numpy() for x in SUMS)
    nodes = np.array([found[i][d] for i, d in zip(rows.tolist(), depth.tolist(), strict=True)], np.int64)
    total = {x: np.zeros(size, np.int64) for x in SUMS[1:]}
    total["least"][:] = np.iinfo(np.int64).max
    for name, values in zip(SUMS[1:], brought, strict=True):
        (np.minimum if name == "least" else np.add).at(total[name], nodes, values)
    members, least, children, leaves, saved = (total[x].tolist() for x in SUMS[1:])

    is_open = np.zeros(size, bool)
    if not last:
        is_open[found[0]] = is_open[found[-1]] = True
    # Children come after their parents, so backwards every node is complete when its turn comes.
    length = [0, *lengths[tree.turn[1:]].tolist()]
    for i, waits in zip(range(size - 1, -1, -1), is_open[::-1].tolist(), strict=True):
        if not waits:
            leaves[i] += not children[i]
            saved[i] += (members[i] - 1) * length[i]
            if i:
                up = tree.parent[i]
                members[up] += members[i]
                least[up] = min(least[up], least[i])
                children[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]

    # Names tell nodes apart across ranges.
    names: list[bytes | None] = [None] * size
    for i in range(size) if level else sorted({*found[0], *found[-1]}) if not last else ():
        names[i] = blake2b(names[tree.parent[i]] + known[tree.turn[i]].tobytes(), digest_size=16).digest() if i else b"root"

    shard = (level << 32) + TaskContext.get().partitionId()
    ends: list[str | None] = [None if level else NONE] * size
    if not level:
        for i, same in groupby(range(len(seqs)), which.__getitem__):
            node = found[i][-1]
            text = ",".join(map(str, ids[list(same)].tolist()))
            if is_open[node]:
                yield _rows(schema, kind=["ends"], name=[names[node]], conv_id=[ids[distinct[i]]], ids=[text])
            else:
                ends[node] = sha256(text.encode()).hexdigest()
    done = np.flatnonzero(~is_open)
    if len(done):
        up = np.array(tree.parent)[done]
        least_of, waits = np.array(least), is_open[up]
        yield _rows(
            schema,
            kind=["node"] * len(done),
            shard=np.full(len(done), shard),
            conv_id=least_of[done],
            depth=np.array(tree.depth)[done],
            parent_conv_id=pa.array(least_of[up], mask=waits | (done == 0)),
            n_convs=np.array(members)[done],
            n_children=np.array(children)[done],
            n_leaves=np.array(leaves)[done],
            saved_tokens=np.array(saved)[done],
            ends_sha256=[ends[i] for i in done],
            name=[names[i] for i in done],
            parent=[names[i] if w else None for i, w in zip(up, waits, strict=True)],
        )
    if last:
        return
    reported: set[int] = set()
    for row, way in {tuple(found[i]): distinct[i] for i in (0, -1)}.items():
        own = [i for i in row if i not in reported]
        reported.update(own)
        values = [dict(zip(SUMS, (tree.depth[i], members[i], least[i], children[i], leaves[i], saved[i]), strict=True)) for i in own]
        yield _rows(
            schema, kind=["way"], shard=[shard], conv_id=[ids[way]], codes=[codes[way].as_py()],
            chars=[chars[way].as_py()], sums=[values], names=[[names[i] for i in row]],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, from rows sorted by node and id; a node's rows may span batches."""
    name, digest = None, None
    for batch in batches:
        for node, ids in zip(batch.column("name").to_pylist(), batch.column("ids"), strict=True):
            if node != name:
                if digest is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], ["name", "digest"])
                name, digest = node, sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], ["name", "digest"])


def prefix_nodes(sequences: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row per distinct beginning of the conversations' turns.

    ``sequences`` has ``conv_id, turns`` as ``coded_turns`` gives them, one row per
    conversation. A conversation without turns belongs to the root alone. Returns
    ``conv_id`` (the smallest with this beginning), ``depth`` (its turns),
    ``parent_conv_id`` (the same of the beginning one turn shorter; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (beginnings in its subtree that nothing
    continues), ``saved_tokens`` (code points that its subtree repeats) and
    ``ends_sha256`` (of the ids of the conversations that end here, in order). An empty table gives no
    rows. ``shard`` is the number of conversations that one task takes, about.
    """
    turns = F.col("turns")
    own = F.struct(F.size("turns").cast("long"), F.lit(1), F.col("conv_id"), F.lit(0), F.lit(0), F.lit(0))
    ways = written(
        sequences.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.flatten(F.transform(turns, lambda t: F.array(t["a"], t["b"]))).alias("codes"),
            F.transform(turns, lambda t: t["chars"]).alias("chars"),
            F.array(own).cast(SUMS_KIND).alias("sums"),
        ),
        "conversations",
    )
    schema = sequences.sparkSession.createDataFrame([], BUILT).toArrow().schema
    levels: list[DataFrame] = []
    last = False
    while not last:
        count = ways.count()
        last = count <= shard
        # Equal conversations are dealt by id, so a group of copies spreads over many ranges.
        ranges = ways.repartition(1) if last else ways.repartitionByRange(-(-count // shard), "codes", "conv_id")
        build = partial(_build, level=len(levels), last=last, schema=schema)
        levels.append(written(ranges.sortWithinPartitions("codes", "conv_id").mapInArrow(build, BUILT), "beginnings"))
        ways = levels[-1].where("kind = 'way'").select(*ways.columns)
    return _joined(levels)


def _joined(levels: list[DataFrame]) -> DataFrame:
    """All levels' nodes; those built beside an open node learn its smallest id, and merged ones their ends."""
    nodes = levels[0].where("kind = 'node'")
    if len(levels) == 1:
        return nodes.select(*NODE)
    merged = levels[1].where("kind = 'node'")
    ways = levels[0].where("kind = 'way'")
    for level in levels[2:]:
        merged = merged.union(level.where("kind = 'node'"))
    for level in levels[1:]:
        ways = ways.union(level.where("kind = 'way'"))
    texts = levels[0].where("kind = 'ends'").select("name", "conv_id", "ids")
    digests = texts.repartition("name").sortWithinPartitions("name", "conv_id").mapInArrow(_digests, "name binary, digest string")
    merged = written(
        merged.drop("ends_sha256")
        .join(digests, "name", "left")
        .withColumn("ends_sha256", F.coalesce("digest", F.lit(NONE)))
        .select("shard", *NODE, "name", "parent"),
        "merged-beginnings",
    )
    # A range has few open nodes, and no more children of them than conversations.
    is_open = ways.select("shard", F.explode("names").alias("parent")).distinct()
    parents = is_open.join(merged.select(F.col("name").alias("parent"), F.col("conv_id").alias("found")), "parent")
    every = nodes.select("shard", *NODE, "name", "parent").union(merged)
    waiting = every.where("parent is not null").join(parents, ["shard", "parent"])
    waiting = waiting.withColumn("parent_conv_id", F.col("found"))
    return every.where("parent is null").select(*NODE).union(waiting.select(*NODE))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """``prefix_nodes`` of a table ``conv_id, turn, role, text``."""
    return prefix_nodes(coded_turns(conversations))


def shared_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of shared beginnings of a folder's conversations."""
    return conversation_trie(spark.read.parquet(f"{folder}/conversations.parquet"))
