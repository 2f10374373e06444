"""Pack documents into training sequences of equal length.

Documents become token ids; only those longer than a sequence are cut into
pieces. The Karmarkar-Karp method then shares the pieces of a group out among as
few sequences as could hold them: it keeps merging the two partial partitions
with the largest imbalance, the fullest sequence of one with the emptiest of the
other, so that imbalances cancel and all sequences end up nearly equal. If one is still too long, the
group gets one sequence more.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from meterwise.llm.common import documents, written

CAPACITY = 2048
#: One long document in FINE_SHARE, chosen by its ids, gives its rest in pieces this short: they level the sequences.
FINE, FINE_SHARE = 32, 4
#: Sequences that one group is packed into, about; groups are packed independently.
GROUP = 128
END = 1
#: Encoded words that a task remembers at most.
REMEMBERED = 250_000


#: Byte-level models write a byte as a visible character: its own Latin-1 one or, for all others, the next from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
SYMBOLS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit values, remembering words seen before.

    Encoding a word costs far more than looking it up, and few words of a corpus
    are new. Texts are taken apart at white space, which needs a tokenizer that
    drops it: one that composes characters, lower-cases, and splits by a pattern
    whose matches are its words. Any other tokenizer encodes whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        self.whole = Tokenizer.from_file(path)
        self.words, self.parts = Memory(self._word), Memory(self._part)
        # Without the vocabulary, which takes long to write out.
        normalizer, splitter = (json.loads(x.__getstate__()) if x else {} for x in (self.whole.normalizer, self.whole.pre_tokenizer))
        steps = [x["type"] for x in normalizer.get("normalizers", [])]
        splits = splitter.get("pretokenizers", [])
        self.by_word = (
            steps == ["NFC", "Replace", "Lowercase"]
            and [x["type"] for x in splits] == ["Split", "ByteLevel"]
            and (splits[0]["behavior"], splits[0]["invert"], splits[1]["use_regex"]) == ("Removed", True, False)
        )
        if self.by_word:
            self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
            self.model = self.whole.model

    def ids(self, text: str) -> bytes:
        if not self.by_word:
            return self._whole(text)
        self.words.trim()
        self.parts.trim()
        if _is_plain(text):
            return b"".join(map(self.words.__getitem__, text.lower().replace("\n", " ").split(" ")))
        words = text.replace("\n", " ").split(" ")
        return b"".join([self.words[w.lower()] if _is_plain(w) else self._whole(w) for w in words])

    def _word(self, word: str) -> bytes:
        """A lower-case word, from its parts unless it is all letters."""
        if word.isalpha():
            return self._part(word)
        if not word.isprintable():  # rare spaces
            return self._whole(word)
        return b"".join([self.words[p] if p.isalpha() else self.parts[p] for p in self.pattern.findall(word)])

    def _whole(self, text: str) -> bytes:
        return _packed(self.whole.encode(text, add_special_tokens=False))

    def _part(self, part: str) -> bytes:
        symbols = part if part.isascii() else part.encode().decode("latin-1").translate(SYMBOLS)
        return array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()


def _is_plain(text: str) -> bool:
    """Whether the text can be lower-cased and split: no special tokens, loose accents or sigmas that may end a word."""
    return "<|" not in text and (text.isascii() or ("Σ" not in text and is_normalized("NFC", text)))


class Memory(dict):
    """Encoded strings. One that is missing is encoded when it is asked for.

    Those used lately are at hand; ``trim`` makes them the older half, which is
    asked before encoding anew, when they have become many.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.encode(key)
        self[key] = found
        return found

    def trim(self) -> None:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()


def _packed(encoded: Encoding) -> bytes:
    return array("I", encoded.ids).tobytes()


def cuts(n: int, capacity: int, fine: bool) -> list[tuple[int, int]]:
    """Starts and lengths of a document's pieces.

    A document that fits into a sequence stays whole. A longer one fills sequences
    first; its rest is one piece or, if ``fine``, many short ones.
    """
    full = n - n % capacity
    step = FINE if fine and full else capacity
    return [(i, capacity) for i in range(0, full, capacity)] + [(i, min(step, n - i)) for i in range(full, n, step)]


def token_pieces(text: Column, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> Column:
    """A text's pieces: ``start, length, ids_crc32, doc_tokens`` and, if asked for, their ``ids``.

    A document ends with id 1; a null or empty text is that id alone.
    """
    kind = "start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids

    @F.arrow_udf(f"array<struct<{kind}>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer)
        last = np.array([END], "<u4").tobytes()
        for texts in batches:
            ends, columns, ids = [0], ([], [], [], []), []
            for text in texts:
                data = encoder.ids(text.as_py() or "") + last
                n = len(data) // 4
                fine = zlib.crc32(data) % FINE_SHARE == 0
                for start, length in cuts(n, capacity, fine):
                    part = data[4 * start : 4 * (start + length)]
                    for column, value in zip(columns, (start, length, zlib.crc32(part), n), strict=True):
                        column.append(value)
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
                ends.append(len(columns[0]))
            arrays = [pa.array(c, pa.int64()) for c in columns] + [pa.array(ids, pa.list_(pa.int32()))] * with_ids
            names = ["start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(arrays, names))

    return pieces(text)


def differencing(lengths: list[int], parts: int) -> list[int]:
    """The part, 0 to ``parts`` - 1, of each length, so that the parts' sums are nearly equal.

    A partial partition is a sorted list of its sums, each with the tree of
    lengths in it; empty parts are left out.
    """
    heap = [(-length, i, [(length, i)]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    pairs: list[tuple[int, int]] = []
    n = len(lengths)
    while len(heap) > 1:
        _, turn, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        both = len(a) + len(b) - parts
        merged = a + b
        if both > 0:
            # Too many sums for the parts: the fullest of these of one meets the emptiest of the other.
            merged = a[both:] + b[both:]
            for (x, left), (y, right) in zip(reversed(a[:both]), b[:both], strict=True):
                merged.append((x + y, n + len(pairs)))
                pairs.append((left, right))
        merged.sort()
        least = merged[0][0] if len(merged) == parts else 0
        heapq.heappush(heap, (least - merged[-1][0], turn, merged))
    out = [0] * (n + len(pairs))
    for part, (_, tree) in enumerate(heap[0][2] if heap else []):
        out[tree] = part
    for i in range(len(pairs) - 1, -1, -1):
        for tree in pairs[i]:
            out[tree] = out[n + i]
    return out[:n]


def level(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The sequence of each piece, in the fewest sequences for which no sum exceeds ``capacity``."""
    parts = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        out = np.array(differencing(lengths.tolist(), parts), int)
        if not len(out) or np.bincount(out, lengths).max() <= capacity:
            return out
        parts += 1


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of the documents' texts and their places in sequences of at most ``capacity`` ids.

    ``docs`` has ``doc_id, text``; ``tokenizer`` is the path of a tokenizer file that
    every executor can read. Returns one row per piece: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset`` and, if asked for, ``ids``, which
    ``sequences`` turns into the sequences themselves.

    Each row of ``docs`` is a document, whether or not its id repeats or is null.
    Null and empty texts are the end id alone; an empty table has no pieces.
    Pieces are dealt to groups by hash, so no group depends on one document,
    however long; a group's rows hold lengths, and ids only if asked for.
    """
    found = token_pieces(F.col("text"), tokenizer, capacity, with_ids)
    # There is a piece at least, so the outer form drops nothing; the plain one would filter first and encode twice.
    pieces = written(docs.select("doc_id", found.alias("found")).select("doc_id", F.inline_outer("found")), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (GROUP * capacity)))

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        lengths = rows["length"].to_numpy()
        full = int((lengths == capacity).sum())
        sequence = np.append(np.arange(full), full + level(lengths[full:], capacity))
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.searchsorted(sequence[order], sequence[order])
        offset = np.empty(len(lengths), np.int64)
        offset[order] = before - before[first]
        rows = rows.drop_columns(["_group"])
        rows = rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence))
        return rows.append_column("offset", pa.array(offset))

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).alias("_group")
    return pieces.select("*", group).groupBy("_group").applyInArrow(place, f"{kind}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, ``sequence_id, ids``, from pieces packed with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def token_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(documents(spark, folder).select("doc_id", "text"), tokenizer)
