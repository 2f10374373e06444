"""Remove passages that repeat, byte by byte, anywhere in a corpus.

A byte goes if a string of 100 bytes that covers it also starts earlier. To find
such strings, suffixes are sorted, as in a suffix array. Sorting one for every
byte of a corpus would multiply its size, so suffixes are grouped first: every
string of 100 bytes is filed under the 24 bytes in it that have the smallest
hash. Equal strings choose the same bytes at the same place, so they meet under
one anchor, and neighbouring strings with one anchor travel as a single passage.
Passages that repeat within a block of texts are settled there, by their hashes, and
only the earliest copy travels. Strings under an anchor that very many passages
share are filed one by one under their own hashes, so that they spread over all tasks.

Tasks sort suffixes with the deep-shallow method: multikey quicksort orders them
by their first bytes, and what still agrees then, often over its whole length,
is ordered with blind tries, which look only at bytes that tell suffixes apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.common import documents, mixed, span_hashes, sums_before, text_blocks, window_hashes, written

LENGTH, ANCHOR = 100, 24
#: Bytes that multikey quicksort looks at before blind tries take over, in words of 8.
SHALLOW = 2
#: Text in bytes whose passages one task sorts, about.
GROUP = 4 << 20
#: An anchor is common if about so many passages have it, judged by one document in SAMPLED.
COMMON, SAMPLED = 4096, 16
#: What a packed blob holds: passages with their text, hashes of single strings, or ranges known to repeat.
PASSAGES, STRINGS, RANGES = 0, 1, 2


def _classes(sorted_keys: np.ndarray) -> np.ndarray:
    """Numbers 0, 1, ... for runs of equal values."""
    return np.cumsum(np.append(False, sorted_keys[1:] != sorted_keys[:-1])) if len(sorted_keys) else sorted_keys


def deep_shallow_sort(text: np.ndarray, starts: np.ndarray, keys: np.ndarray, length: int = LENGTH):
    """Sort the strings of ``length`` bytes at ``starts`` within each value of ``keys``.

    Returns the order and, for each place in it, a number that equal strings share.
    """
    strings = sliding_window_view(text, length)
    order = np.argsort(keys, kind="stable")
    group = _classes(keys[order])
    # Multikey quicksort, a word at a time: only strings that agree so far are split further.
    for word in range(SHALLOW):
        size = np.bincount(group) if len(group) else group
        open_ = np.flatnonzero(size[group] > 1)
        if not len(open_):
            return order, group
        at = starts[order[open_]] + 8 * word
        value = sliding_window_view(text, 8)[at].view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((value, group[open_]))
        order[open_] = order[open_][by]
        fresh = np.zeros(len(order), bool)
        fresh[1:] = group[1:] != group[:-1]
        value = value[by]
        split = (value[1:] != value[:-1]) & (open_[1:] == open_[:-1] + 1)
        fresh[open_[1:][split]] = True
        group = np.cumsum(fresh)
    # Blind tries, all groups at once: the first string of each group is a leaf; every other one
    # branches off where it first differs, and those that branch off alike form the next groups.
    first = np.searchsorted(group, group)
    open_ = np.flatnonzero(np.bincount(group)[group] > 1) if len(group) else group
    settled = np.zeros(len(order), bool)  # equal to a leaf
    while len(open_):
        depth, own, other = _differences(strings, starts[order[open_]], starts[order[first[open_]]])
        same = own == other
        # Smaller strings come first, those that differ sooner foremost; larger ones the other way round.
        branch = np.where(own < other, depth, 2 * length - depth) * 256 + own
        branch[same] = length * 256
        by = np.lexsort((branch, first[open_]))
        order[open_], branch, same = order[open_][by], branch[by], same[by]
        head = first[open_]
        fresh = np.append(True, (branch[1:] != branch[:-1]) | (head[1:] != head[:-1]))
        first[open_] = open_[fresh][np.cumsum(fresh) - 1]
        settled[open_] = same
        size = np.bincount(np.cumsum(fresh) - 1)[np.cumsum(fresh) - 1]
        open_ = open_[(size > 1) & ~same]
    return order, first


def _differences(strings: np.ndarray, mine: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where strings first differ from others, and both bytes there; equal bytes if they don't differ."""
    out = np.zeros((3, len(mine)), np.int64)
    for at in range(0, len(mine), 1 << 15):
        a, b = strings[mine[at : at + (1 << 15)]], strings[leaves[at : at + (1 << 15)]]
        depth, rows = (a != b).argmax(1), np.arange(len(a))
        out[:, at : at + len(a)] = depth, a[rows, depth], b[rows, depth]
    return tuple(out)


def _earliest(order: np.ndarray, group: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each string, whether an equal one stands earlier."""
    docs, places = docs[order], places[order]
    by = np.lexsort((places, docs, group))
    head = by[np.searchsorted(group[by], group[by])]
    later = (docs[by] != docs[head]) | (places[by] != places[head])
    out = np.zeros(len(order), bool)
    out[order[by]] = later
    return out


def _later(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each key, whether an equal one stands earlier."""
    order = np.argsort(keys, kind="stable")
    return _earliest(order, _classes(keys[order]), docs, places)


def _steps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _joined(docs: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of a block's rows, with those that overlap joined."""
    by = np.argsort(first, kind="stable")
    docs, first, reach = docs[by], first[by], np.maximum.accumulate(end[by])
    fresh = np.append(True, (first[1:] > reach[:-1]) | (docs[1:] != docs[:-1]))[: len(first)]
    return docs[fresh], first[fresh], reach[np.append(fresh[1:], True)[: len(first)]]


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: first start, last start, the anchor's place and its hash."""
    n = len(data)
    inside = np.zeros(max(0, n - LENGTH + 1), bool)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= LENGTH:
            inside[a : b - LENGTH + 1] = True
    if not inside.any():
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64)
    hashes = window_hashes(data, ANCHOR)
    # The smallest hash in reach of each start; its place in the lower half makes the first one win.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach, done = LENGTH - ANCHOR + 1, 1
    while done < reach:
        step = min(done, reach - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.append(True, anchor[1:] != anchor[:-1])
    first = np.flatnonzero(inside & (change | ~np.append(False, inside[:-1])))
    last = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True))
    return first, last, anchor[first], hashes[anchor[first]]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many different passages of each block have an anchor."""
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(1)):
            first, last, _, h = passages(data, offsets)
            _, one = np.unique(span_hashes(sums_before(data), first, last + LENGTH), return_index=True)
            found, count = np.unique(h[one].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], ["anchor", "n"])


def common_anchors(docs: DataFrame) -> np.ndarray:
    """Hashes of the anchors that very many passages share, at most one for each ``COMMON`` passages or so."""
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).mapInArrow(_anchors, "anchor long, n long")
    many = some.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= max(2, COMMON // SAMPLED))
    return np.array([r["anchor"] for r in many.select("anchor").collect()], np.int64).view(np.uint64)


def _filed(groups: int, common: np.ndarray):
    """Sends every text's passages to the groups of their anchors, packed by the block.

    Strings under ``common`` anchors go to the groups of their own hashes.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)

        def packed(arrays: list[np.ndarray]) -> bytes:
            blob = b"".join([x.tobytes() for x in arrays])
            return np.int64(len(blob)).tobytes() + codec.compress(blob, asbytes=True)

        def parts(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            group = (hashes % np.uint64(groups)).astype(np.int32)
            by = np.argsort(group, kind="stable")
            found, edges = np.unique(group[by], return_index=True)
            return zip(found, np.split(by, edges[1:]), strict=True) if len(by) else iter(())

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                first, last, anchor, h = passages(data, offsets)
                if not len(first):
                    continue
                doc, sums, out = np.searchsorted(offsets, first, "right") - 1, sums_before(data), []
                # Of equal passages only the earliest goes on.
                later = _later(span_hashes(sums, first, last + LENGTH), ids[row + doc], first - offsets[doc])
                again = [(doc[later], first[later], last[later] + LENGTH)]
                first, last, anchor, h, doc = (x[~later] for x in (first, last, anchor, h, doc))
                shared = np.isin(h, common)
                if shared.any():
                    n = last[shared] - first[shared] + 1
                    at, of = np.repeat(first[shared], n) + _steps(n), np.repeat(doc[shared], n)
                    keys = span_hashes(sums, at, at + LENGTH)
                    later = _later(keys, ids[row + of], at - offsets[of])
                    again.append((of[later], at[later], at[later] + LENGTH))
                    at, of, keys = at[~later], of[~later], keys[~later]
                    for group, part in parts(keys):
                        columns = [keys[part], ids[row + of[part]], at[part] - offsets[of[part]]]
                        out.append((group, STRINGS, packed(columns)))
                    first, last, anchor, h, doc = (x[~shared] for x in (first, last, anchor, h, doc))
                of, at, end = _joined(*[np.concatenate(c) for c in zip(*again, strict=True)])
                if len(of):
                    group = int(mixed(sums[-1:])[0]) % groups
                    out.append((group, RANGES, packed([ids[row + of], at - offsets[of], end - offsets[of]])))
                for group, part in parts(h):
                    sizes = last[part] - first[part] + LENGTH
                    ends = np.cumsum(sizes)
                    text = data[np.repeat(first[part] - ends + sizes, sizes) + np.arange(ends[-1])]
                    columns = (ids[row + doc[part]], first[part] - offsets[doc[part]])
                    small = np.stack([sizes - LENGTH, anchor[part] - first[part]]).astype(np.uint8)
                    arrays = [np.int64(len(part)), *columns, small, text]
                    out.append((group, PASSAGES, packed(arrays)))
                kinds = pa.int32(), pa.int32(), pa.binary()
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["group", "kind", "blob"])

    return send


def _unpacked(blob: pa.BinaryScalar) -> pa.Buffer:
    packed = blob.as_buffer()
    return pa.decompress(packed.slice(8), int(np.frombuffer(packed, np.int64, 1)[0]), "zstd")


def _triples(blobs: pa.ChunkedArray) -> np.ndarray:
    """The three columns of packed strings or ranges."""
    return np.concatenate([np.zeros((3, 0), np.int64), *[np.frombuffer(_unpacked(b), np.int64).reshape(3, -1) for b in blobs]], 1)


def _opened(blobs: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """The passages of a group: documents, starts there, sizes, anchors' places in them, and their text."""
    columns: tuple[list, ...] = ([], [], [], [], [])
    for blob in blobs:
        data = _unpacked(blob)
        n = int(np.frombuffer(data, np.int64, 1)[0])
        columns[0].append(np.frombuffer(data, np.int64, n, 8))
        columns[1].append(np.frombuffer(data, np.int64, n, 8 + 8 * n))
        columns[2].append(np.frombuffer(data, np.uint8, n, 8 + 16 * n))
        columns[3].append(np.frombuffer(data, np.uint8, n, 8 + 17 * n))
        columns[4].append(np.frombuffer(data, np.uint8, -1, 8 + 18 * n))
    return tuple(np.concatenate(c) for c in columns)


def _repeats(part: pa.Table) -> pa.Table:
    """The ranges of a group's documents that equal strings cover which start earlier."""
    blobs = [part.filter(pc.equal(part["kind"], kind))["blob"] for kind in (PASSAGES, STRINGS, RANGES)]
    keys, docs, places = _triples(blobs[STRINGS])
    later = _later(keys, docs, places)
    found = [_triples(blobs[RANGES]), np.stack([docs[later], places[later], places[later] + LENGTH])]
    if len(blobs[PASSAGES]):
        found.append(_repeated_passages(blobs[PASSAGES]))
    return pa.table(list(np.concatenate(found, 1)), ["doc_id", "first", "end"])


def _repeated_passages(blobs: pa.ChunkedArray) -> np.ndarray:
    """The same for passages that came with their text."""
    docs, places, sizes, anchors, text = _opened(blobs)
    sizes, anchors = sizes.astype(np.int64) + LENGTH, anchors.astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    found = np.ascontiguousarray(sliding_window_view(text, ANCHOR)[starts + anchors]).view(f"V{ANCHOR}").ravel()
    _, anchor, count = np.unique(found, return_inverse=True, return_counts=True)
    met = np.flatnonzero(count[anchor] > 1)
    docs, places, sizes, starts, anchor, anchors = (x[met] for x in (docs, places, sizes, starts, anchor, anchors))
    # Whole passages first. Equal first and last strings and sizes make them equal, as both overlap.
    order, group = deep_shallow_sort(text, starts, anchor * 256 + sizes)
    same = np.empty(len(order), np.int64)
    same[order] = group
    order, group = deep_shallow_sort(text, starts + sizes - LENGTH, same)
    later = _earliest(order, group, docs, places)
    found = [(docs[later], places[later], sizes[later])]
    # Then the strings of passages that are new but share their anchor with other ones.
    left = np.flatnonzero(~later)
    if len(left):
        many = np.bincount(anchor[left])[anchor[left]] > 1
        left = left[many]
    if len(left):
        n = sizes[left] - LENGTH + 1
        row = np.repeat(left, n)
        step = _steps(n)
        # Equal strings have their anchor at the same place.
        keys = anchor[row] * 256 + (anchors[row] - step)
        order, group = deep_shallow_sort(text, starts[row] + step, keys)
        again = _earliest(order, group, docs[row], places[row] + step)
        # Join neighbouring strings into ranges.
        begins = again & ~np.append(False, again[:-1] & (row[1:] == row[:-1]))
        ends = again & ~np.append(again[1:] & (row[1:] == row[:-1]), False)
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        found.append((docs[row[begins]], places[row[begins]] + step[begins], ends - begins + LENGTH))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return np.stack([columns[0], columns[1], columns[1] + columns[2]])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges of bytes to remove, ``doc_id, first, end`` (exclusive); they may overlap."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    filed = docs.mapInArrow(_filed(max(1, -(-size // GROUP)), common_anchors(docs)), "group int, kind int, blob binary")
    return filed.groupBy("group").applyInArrow(lambda part: _repeats(part), "doc_id long, first long, end long")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of 100 bytes that also starts earlier.

    Earlier means in a document with a smaller id, or sooner in the same one. All
    strings are judged on the input, not on what is left. Returns ``doc_id``, the
    bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``, the number of runs
    removed. What is left may end within a character, so it is binary.

    Null and empty texts have no bytes. Rows with a null id keep their text and
    take nothing from others. Repeated rows of one id are alike and don't
    remove each other. Equal passages within a block of texts, and strings whose anchor
    very many passages share, are told by 64-bit hashes, all others by their bytes.
    """
    found = written(repeated_ranges(docs), "repeats")
    spans = found.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("first", "end")).alias("spans"))

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, runs = [], [], []
        for text, ranges in zip(texts, spans, strict=True):
            data = text.as_buffer() if text.is_valid else b""
            if not ranges.is_valid:
                kept.append(bytes(data))
                removed.append(0)
                runs.append(0)
                continue
            first, end = (ranges.values.field(k).to_numpy() for k in (0, 1))
            data = np.frombuffer(data, np.uint8)
            change = np.bincount(first, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
            gone = np.cumsum(change)[: len(data)] > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            ["kept", "n_removed", "n_spans"],
        )

    rows = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("_doc"), "left")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return rows.select("doc_id", size, cut("text", "spans").alias("cut")).select("doc_id", "n_bytes", "cut.*")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once repeated passages of 100 bytes or more are gone."""
    out = drop_repeated_passages(documents(spark, folder))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
