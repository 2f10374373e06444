"""Remove lines that repeat across documents.

Boilerplate such as licence notes, menus and footers stands in many documents.
Lines are compared by a normalised key: white space stripped at both ends and
A to Z lower-cased. A key that is long enough and found in enough documents
loses its lines everywhere but in one document, the one with the largest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.common import documents, written

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per line long enough to count: ``doc_id, pos`` and its key's 128-bit hash ``a, b``."""
    key = F.translate(F.btrim("line", F.lit(" \t\n\x0b\f\r")), _UPPER, _UPPER.lower())
    return (
        docs.where("doc_id is not null")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .where(F.char_length("line") >= min_length)
        .select("doc_id", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_length)
        .select("doc_id", "pos", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """The documents without the lines that at least ``min_documents`` of them share.

    Returns the columns of ``docs``, with ``text`` shortened, plus ``n_lines``
    (before dropping) and ``n_dropped``, which replace columns of these names.
    The lines left are joined in their order. A null or empty text counts as one
    empty line and comes back as it was; a text that loses all its lines becomes
    empty. Repeated rows of one id count as one document. Rows with a null id
    aren't counted and lose nothing.

    Each key is counted with partial sums, so a line found everywhere is no hot
    key; the join that finds its positions may be split by adaptive execution.
    """
    keys = written(line_keys(docs, min_length), "line-keys")
    repeated = (
        keys.groupBy("a", "b", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("a", "b", "keeper")
    )
    dropped = (
        keys.join(repeated, ["a", "b"])
        .where("doc_id != keeper")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("pos").alias("_dropped"))
    )
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    )
    names = [F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped", "text")]
    at = docs.columns.index("text")
    return (
        docs.join(dropped, docs["doc_id"] == dropped["_doc"], "left")
        .withColumn("_lines", lines)
        .select(
            *names[:at],
            text.alias("text"),
            *names[at:],
            F.coalesce(F.size("_lines"), F.lit(1)).cast("long").alias("n_lines"),
            F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once lines shared by three or more documents are gone."""
    return drop_repeated_lines(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
