"""The corpus operators against brute force, on small made-up rows with odd ones among them."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterwise.llm import (
    embedding_dedup,
    language_id,
    line_dedup,
    mixing,
    nearest_vectors,
    ngram_join,
    packing,
    passage_dedup,
    quality_classifier,
    secrets_scan,
)
from meterwise.llm.common import components
from meterwise.llm.features import characters, ngram_buckets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_texts(seed=1):
    """Made-up texts with copies, near copies, shared lines, and null, empty, blank and long ones."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice(["tha", "re", "on", "éa", "st", "in"]) for _ in range(r.randint(1, 3)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared = [line(12) for _ in range(3)]
    texts = [None, "", "  \n\t", "one", "One two", "one two"]
    for _ in range(12):
        text = "\n".join([line(r.randint(5, 40)), r.choice(shared), line(20)])
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts += [text, text.upper() if r.random() < 0.3 else text, " ".join(words)]
    return [*texts, "\n".join(line(30) for _ in range(60)), "ab" * 400, "x" * 350]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, i) for i, t in enumerate(some_texts())]
    # Columns with the names that operators add must do no harm.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long").repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(t or "" for t in some_texts()))


def groups_of(ids, links):
    """Smallest reachable id, by brute force."""
    found = {i: i for i in ids}
    while True:
        before = dict(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return found


def test_components_of_a_long_path_and_an_empty_table(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7), (None, 3)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_line_dedup(docs, texts):
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    key = lambda x: x.strip(" \t\n\v\f\r").translate(lower)
    holders = {}
    for i, t in texts.items():
        for x in set(map(key, t.split("\n"))):
            if len(x) >= 20:
                holders.setdefault(x, []).append(i)
    gone = {x: max(ids) for x, ids in holders.items() if len(ids) >= 3}
    for r in line_dedup.drop_repeated_lines(docs).collect():
        kept = [x for x in texts[r["doc_id"]].split("\n") if gone.get(key(x), r["doc_id"]) == r["doc_id"]]
        lines = texts[r["doc_id"]].count("\n") + 1
        assert ((r["text"] or ""), r["n_lines"], r["n_dropped"]) == ("\n".join(kept), lines, lines - len(kept))
    assert gone


def test_ngram_groups(docs, texts):
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(t.translate(lower))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = groups_of(sets, links)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), want[i]) for i in sets} and links


@pytest.mark.parametrize("common, sampled", [(passage_dedup.COMMON, passage_dedup.SAMPLED), (2, 1)])
def test_passage_dedup(docs, texts, monkeypatch, common, sampled):
    monkeypatch.setattr(passage_dedup, "COMMON", common)
    monkeypatch.setattr(passage_dedup, "SAMPLED", sampled)
    seen, want = set(), {}
    for i, t in texts.items():
        data, gone = t.encode(), set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        want[i] = bytes(c for p, c in enumerate(data) if p not in gone), len(gone), sum(p - 1 not in gone for p in gone)
    found = passage_dedup.drop_repeated_passages(docs).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in found} == want


def filed(texts, common=()):
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    return pa.Table.from_batches(passage_dedup._filed(64, np.array(common, np.uint64))([batch])).to_pylist()


def test_a_long_run_of_one_character_takes_little_memory():
    filed(["x" * 1000])  # what is kept between calls doesn't count
    tracemalloc.start()
    rows = filed(["x" * 500_000])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 * 500_000 and sum(len(r["blob"]) for r in rows) < 1000


def test_a_passage_of_many_documents_spreads_over_the_groups():
    r = random.Random(5)
    noise = lambda n: "".join(r.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    shared = noise(300)
    texts = [noise(150) + shared + noise(150) for _ in range(600)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(600)), pa.array(texts)], ["doc_id", "text"])
    counts = pa.Table.from_batches(passage_dedup._anchors([batch])).to_pandas()
    common = counts[counts["n"] > 100]["anchor"].to_numpy().view(np.uint64)
    assert len(common)

    def largest(common):
        sizes = Counter()
        for row in filed(texts, common):
            sizes[row["group"]] += len(row["blob"])
        return max(sizes.values()) / (sum(sizes.values()) / 64)

    assert largest(common) < 3 < largest([])


def test_deep_shallow_sort_sorts():
    text = np.frombuffer(b"banana" * 60 + b"bandana" * 30, np.uint8)
    starts = np.random.default_rng(0).permutation(len(text) - 100)
    order, group = passage_dedup.deep_shallow_sort(text, starts, np.zeros(len(starts), int))
    strings = [text[s : s + 100].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert all((a == b) == (x == y) for a, b, x, y in zip(strings, strings[1:], group, group[1:], strict=False))


def test_packing_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(docs, path, capacity=256, with_ids=True)
    pieces, whole = {}, {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    for r in packed.collect():
        assert whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["ids"]
        pieces.setdefault(r["doc_id"], {})[r["start"]] = r["ids"]
    tokenizer = Tokenizer.from_file(path)
    for i, t in texts.items():
        ids = [x for _, part in sorted(pieces[i].items()) for x in part]
        assert ids == [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
    assert max(map(len, whole.values())) <= 256


def test_words_encode_as_in_whole_texts():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ["It's ΣΑΣ 12ab, été  x\x1cy", "<|endoftext|> a<|b İstanbul\r\nğ", "日本語 mixed!!don't"]:
        ids = np.frombuffer(encoder.ids(text), "<u4").tolist()
        assert ids == encoder.whole.encode(text, add_special_tokens=False).ids


def test_secrets(spark):
    # Credentials made up for the test.
    body = "a1B2" * 7 + "zz"
    texts = [
        f'İ password = "hunter2hunter2" token: short ghp_{body}{secrets_scan.checksum(body)}',
        f"AKIA{'Z9' * 8} AKIAshort {'0af3' * 9} API_KEY:{'0f' * 20} passwordtoken=token=abcdefgh ghp_{body}000000",
        None,
        "",
        "e" * 31 + "g" + "d" * 32 + "-" + "ab" * 40,
    ]
    patterns = {
        "assign": (secrets_scan._ASSIGN, lambda m: len(m[1]) >= 8),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select("doc_id", secrets_scan.secret_spans(rows["text"]).alias("spans")).collect()
    for r in found:
        want = [
            (m.start(), k, m.end())
            for k, (p, fits) in patterns.items()
            for m in p.finditer(texts[r["doc_id"]] or "")
            if fits(m)
        ]
        got = [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["kind"] != "checked"]
        assert got == sorted(want, key=lambda s: (s[0], list(patterns).index(s[1])))
    assert Counter(s["kind"] for r in found for s in r["spans"])["checked"] == 1


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    sizes = {i: len(WORD.findall(t)) for i, t in texts.items()}
    by = {}
    for r in rows:
        assert r["size"] == sizes[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"]
        by.setdefault(r["source"], []).append(r)
    weights = dict(zip(sorted(by, key=lambda s: (s is None, s)), [5, 2, 1, 5, 2], strict=True))
    left, open_, want = 1.5 * sum(sizes.values()), set(by), {}
    limit = {s: 2 * sum(r["size"] for r in x) for s, x in by.items()}
    while over := [s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > limit[s]]:
        want |= {s: limit[s] for s in over}
        open_ -= set(over)
        left -= sum(limit[s] for s in over)
    want |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    for s, x in by.items():
        assert x[0]["target"] == pytest.approx(want[s]) and sum(r["taken"] for r in x) == pytest.approx(want[s], abs=1)
    mixed = mixing.repeated(mixing.mix(docs)).collect()
    assert sum(len(WORD.findall(r["text"] or "")) for r in mixed) == sum(r["taken"] for r in rows)


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(600, 16)).astype(np.float32)
    x[40:60] = x[40] * r.uniform(0.5, 2, (20, 1)) + r.normal(size=(20, 16)) * 0.12
    x[70:80] = x[70]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] + [1.0] * 15), (904, [])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), x.astype(np.float64)


def test_embedding_groups(vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 200)
    table, x = vectors
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9 - 1e-12
    np.fill_diagonal(near, False)
    want = groups_of([*range(600), *range(900, 905)], np.argwhere(near).tolist())
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_dedup.near_vectors(table).collect()}
    links = dict(enumerate(near.sum(1).tolist()))
    assert found == {i: (links.get(i, 0), c, c == i) for i, c in want.items()}


def test_nearest_vectors_recall(vectors):
    table, x = vectors
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = nearest_vectors.search(table, table.where("vec_id % 5 = 0")).toPandas()
    hits = 0
    for i in range(0, 600, 5):
        near = x @ x[i]
        near[i] = -2
        hits += len(set(np.lexsort((np.arange(600), -near.round(12)))[:5]) & set(found[found["query_id"] == i]["vec_id"]))
    assert hits >= 0.9 * 600 and found["query_id"].max() < 900


def test_nearest_vectors_of_every_length(spark):
    r = np.random.default_rng(4)
    x = {i: r.normal(size=(16, 8, 3)[(i > 0) + (i > 300)]) for i in range(340)}  # one of 16, 300 of 8, 39 of 3
    table = spark.createDataFrame([(i, v.tolist()) for i, v in x.items()], "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 10 = 0").union(spark.createDataFrame([(999, [1.0, 2.0])], table.schema))
    found = nearest_vectors.search(table, asked).toPandas()
    assert Counter(found["query_id"]) == {i: 5 for i in range(10, 340, 10)}
    hits = 0
    for i in range(10, 340, 10):
        cosine = {j: v @ x[i] / np.linalg.norm(v) for j, v in x.items() if len(v) == len(x[i]) and j != i}
        hits += len(set(sorted(cosine, key=cosine.get)[-5:]) & set(found[found["query_id"] == i]["vec_id"]))
    assert hits >= 0.9 * len(found)


def test_classifiers_on_held_out_documents(spark):
    r = random.Random(5)
    speak = {"aa": ["lor", "mi", "tas"], "bb": ["zug", "krü", "pft"]}
    rows = []
    for i in range(400):
        lang, good = r.choice(list(speak)), r.random() < 0.7
        words = ["".join(r.choices(speak[lang], k=3)) for _ in range(60)]
        rows.append((i, " ".join(words) if good else " ".join(w + "$$$" for w in words), lang, int(good)))
    rows += [(1000, None, None, None), (1001, "", "aa", 1), (1002, "123 !?", "bb", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").repartition(2)
    model = quality_classifier.fit(table, table)
    best = language_id.fit(table)
    found = table.select(
        "*", quality_classifier.quality_score(table["text"], model).alias("score"), language_id.language(table["text"], best).alias("l")
    ).collect()
    aside = [x for x in found if x["doc_id"] < 1000 and zlib.crc32(str(x["doc_id"]).encode()) % 5 == 0]
    assert len(aside) > 50
    assert np.mean([(x["score"] >= 0.3) == x["quality"] for x in aside]) > 0.97
    assert np.mean([x["l"]["lang_pred"] == x["lang"] for x in aside]) > 0.97
    assert {x["l"]["lang_pred"] for x in found if x["doc_id"] >= 1000} == {"und"}


def test_characters_count_once_however_many_bytes_they_have():
    texts = ["", "aé€😀Z", "é", "abc"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    chars, at = characters(data, offsets, lower=True)
    assert at.tolist() == [0, 0, 5, 6, 9]
    assert [int(c).to_bytes(4, "little").rstrip(b"\0").decode() for c in chars] == list("aé€😀zéabc")
    pairs = ngram_buckets(chars, at, 2, 15)
    assert (pairs == 1 << 15).tolist() == [False] * 4 + [True, True, False, False, True]


def test_mix_of_sources_without_words(spark):
    rows = [(1, "a b c", "s"), (2, "", "t"), (3, None, "t"), (4, "  ", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(table)
    assert {(r["doc_id"], r["size"], r["taken"]) for r in mixed.collect()} == {(1, 3, 5), (2, 0, 0), (3, 0, 0), (4, 0, 0)}
    assert mixing.repeated(mixed).count() == 5
    assert {r["taken"] for r in mixing.mix(table.where("doc_id > 1")).collect()} == {0}


def test_families_of_near_copies_that_no_hub_joins(spark):
    """Many copies of one made-up text whose changes grow, so that similarity to each other lies around the limit."""
    r = random.Random(9)
    words = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(90):
        changed = list(words)
        for place in r.sample(range(150), i % 9):
            changed[place] = f"x{r.random()}"
        texts.append(" ".join(changed))
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[44]), (5, "another text of the same id " * 3), (7, texts[7])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sets = [(i, set(zip(*(t.split()[k:] for k in range(5)), strict=False))) for i, t in rows]
    links = [(i, j) for i, a in sets for j, b in sets if 100 * len(a & b) >= 75 * len(a | b)]
    want = groups_of(range(90), links)
    assert len(set(want.values())) > 10
    found = ngram_join.similar_documents(table).collect()
    assert all(x["component_id"] == want[x["doc_id"]] for x in found) and len(found) == len(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert ngram_join.similar_documents(none).count() == 0
    assert passage_dedup.drop_repeated_passages(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert packing.pack(none, path).count() == 0
    assert language_id.fit(none) is None
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_vectors(empty).count() == 0
    assert nearest_vectors.search(empty, empty).count() == 0

