"""The tree of shared beginnings against brute force, on small made-up conversations."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from meterwise.llm.conversation_trie import NODE, coded_turns, conversation_trie, medians_first, prefix_nodes

KIND = "conv_id long, turn long, role string, text string, depth long"


def made_up_turns(seed=3, count=60):
    """Made-up chat turns: shared beginnings, copies, repeated and null turn numbers, null and empty texts."""
    r = random.Random(seed)
    rows = []
    for c in range(count):
        for t in range(r.choice([1, 2, 3, 3, 5])):
            rows.append((c, t, r.choice(["user", "user", None, ""]), r.choice(["hé", "a", "", None]), 7))
    rows += [(100 + c, t, "user", f"turn {t}", 7) for c in range(25) for t in range(4)]  # a large group of copies
    rows += [(200, t, "bot", "long " * t, 7) for t in range(80)]
    rows += [(201, None, "user", "b", 7), (201, 0, "user", "b", 7), (201, 0, "user", "a", 7), (None, 0, "user", "a", 7)]
    return rows


def brute(sequences):
    """Every beginning of every conversation, with all of its figures, from lists in memory."""
    members = {}
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    children = {}
    for p in members:
        if p:
            children.setdefault(p[:-1], []).append(p)
    out = []
    for p, ids in members.items():
        below = [q for q in members if q[: len(p)] == p]
        ends = sorted(c for c in ids if len(sequences[c]) == len(p))
        out.append((
            min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), len(children.get(p, [])),
            sum(q not in children for q in below), sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q),
            sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def found(nodes):
    return sorted((tuple(r[c] for c in NODE) for r in nodes.collect()), key=repr)


@pytest.mark.parametrize("shard", [8, 40, 1000])
def test_nodes_equal_brute_force_however_conversations_are_cut_into_ranges(spark, shard):
    rows = made_up_turns()
    by_id = {}
    for c, turn, role, text, _ in rows:
        if c is not None:
            by_id.setdefault(c, []).append((-1 if turn is None else turn, role or "", text or ""))
    sequences = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in by_id.items()}
    sequences |= {300: (), 301: ()}  # conversations without turns belong to the root
    coded = coded_turns(spark.createDataFrame(rows, KIND).repartition(3))
    empty = spark.range(300, 302).select(F.col("id").alias("conv_id")).join(coded.limit(1).select("turns"))
    coded = coded.union(empty.select("conv_id", F.slice("turns", 1, 0)))
    assert found(prefix_nodes(coded, shard)) == brute(sequences)


def test_no_conversations_have_no_tree(spark):
    assert conversation_trie(spark.createDataFrame([], KIND)).count() == 0
    assert conversation_trie(spark.createDataFrame([(None, 0, "user", "a", 1)], KIND)).count() == 0


def test_medians_come_before_the_halves_they_split():
    assert list(medians_first(0)) == []
    assert list(medians_first(3)) == [1, 2, 0]
    assert sorted(medians_first(100)) == list(range(100))
