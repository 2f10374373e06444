"""Find credentials in texts: keywords first, then patterns, then checksums.

An Aho-Corasick automaton finds every keyword in one pass over the text.
Patterns are tried only where a keyword stands, anchored to it, and candidates
whose format carries a checksum count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.common import documents

#: Kinds of secrets in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "checked")
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Tokens that end in a checksum of what stands before it: prefix, then 30 letters or digits, then 6.
CHECKED = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CHECKED = re.compile(r"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LEAST = {"assign": 8, "access": 16, "hex": 32}
#: A run of 32 hexadecimal digits covers at least 4 of every 8th character.
_STEP = 8
_SPARSE = re.compile(r"[0-9a-f]{%d,}" % (_LEAST["hex"] // _STEP))
_LOWER = {c: c + 32 for c in range(65, 91)}


def keywords() -> ahocorasick.Automaton:
    """The automaton over lower-cased keywords; each gives its length and kind."""
    out = ahocorasick.Automaton()
    for kind, found in (("assign", ASSIGNED), ("access", ("akia",)), ("checked", CHECKED)):
        for word in found:
            out.add_word(word, (len(word), kind))
    out.make_automaton()
    return out


def checksum(body: str) -> str:
    """The six base-62 digits of the CRC-32 that end a checked token."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


def hex_runs(text: str) -> Iterator[tuple[int, int]]:
    """Runs of at least 32 hexadecimal digits, found by looking at every eighth character first."""
    end = 0
    for hit in _SPARSE.finditer(text[_STEP - 1 :: _STEP]):
        # The characters between may end one run and begin another, so every place of the hit counts.
        for at in range(hit.start() * _STEP + _STEP - 1, hit.end() * _STEP, _STEP):
            if at < end:
                continue
            start = at
            while start > end and text[start - 1] in "0123456789abcdef":
                start -= 1
            end = _HEX.match(text, start).end()
            if end - start >= _LEAST["hex"]:
                yield start, end


def spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """``(start, kind's place in KINDS, end)`` of all secrets, sorted; ends are exclusive."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow when lower-cased
        lower = text.translate(_LOWER)
    found = [(start, 2, end) for start, end in hex_runs(text)]
    done = {"assign": 0, "access": 0, "checked": 0}
    hits = sorted((end + 1 - size, kind) for end, (size, kind) in automaton.iter(lower))
    for start, kind in hits:
        if start < done[kind]:
            continue
        if kind == "assign" and (m := _ASSIGN.match(text, start)):
            done[kind] = m.end()
            if len(m[1]) >= _LEAST[kind]:
                found.append((start, 0, m.end()))
        elif kind == "access" and (m := _ACCESS.match(text, start)):
            done[kind] = m.end()
            if m.end() - start >= _LEAST[kind]:
                found.append((start, 1, m.end()))
        elif kind == "checked" and (m := _CHECKED.match(text, start)) and checksum(m[1]) == m[2]:
            done[kind] = m.end()
            found.append((start, 3, m.end()))
    return sorted(found)


def secret_spans(text: Column) -> Column:
    """All secrets of a text as an array of ``kind, start, end`` (characters, end exclusive).

    Ordered by start, then kind as in ``KINDS``. Spans of one kind don't
    overlap; those of different kinds may. Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = keywords()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array(
                [
                    [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(t.as_py() or "", automaton)]
                    for t in texts
                ],
                kind,
            )

    return find(text)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = documents(spark, folder).select("doc_id", secret_spans(F.col("text")).alias("found"))

    def joined(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*KINDS[:3]))
    return found.select(
        "doc_id",
        *map(number, KINDS[:3]),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        number("checked"),
    )
