"""Mix document sources to target weights.

Every source has a weight and a size in words. A budget of words is shared by
weight, but no source may be read more than ``max_epochs`` times: sources at
that limit are clamped and what they can't take is shared among the others, by
weight again, until no target is above its limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.common import documents, written

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: The mix's size as a share of all words, and how often a source may be read.
SHARE, MAX_EPOCHS = 1.5, 2.0
#: Slices of a source in its random order; only one of them is ever sorted.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, weight``: weights dealt to the sources by name (code points), null last."""
    # One row per source is all that this window orders.
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = (F.row_number().over(order) - 1) % len(weights)
    return sizes.select("source", F.get(F.array(*map(F.lit, weights)), place).alias("weight"))


def fill(sizes: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Capped water-filling: adds each source's ``target`` to ``source, source_size, weight``.

    The budget is ``share`` times all words. Sources fill in the order in which
    they reach their limits, the one with the least room for its weight first; a
    source is clamped if its share of what is left then would exceed its limit.
    If all limits together are below the budget, every source is at its limit.
    A source with null or no weight gets 0.
    """
    room = F.col("source_size") * max_epochs
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    order = Window.orderBy(F.when(weight > 0, room / weight).asc_nulls_last(), F.col("source"))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    left = total - F.coalesce(F.sum(F.when(weight > 0, room).otherwise(0.0)).over(before), F.lit(0.0))
    level = F.when(weight > 0, left / F.sum(weight).over(rest))
    clamped = F.coalesce(level * weight >= room, F.lit(False))
    filled = sizes.withColumn("_level", level).withColumn("_clamped", clamped)
    # The first source that isn't clamped sets the level for all that follow.
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first(F.when(~F.col("_clamped"), F.col("_level")), ignorenulls=True).over(whole)
    return filled.withColumn(
        "target", F.when(F.col("_clamped"), room).otherwise(F.coalesce(F.least(level * weight, room), F.lit(0.0)))
    ).drop("_level", "_clamped")


def mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` has ``source`` and ``text``; ``weights`` has one row ``source,
    weight`` per source (the default deals ``WEIGHTS`` by name). Adds ``size``
    (words), ``source_size``, ``target`` (words wanted of the source) and
    ``taken``, which replace columns of these names.

    A source is read whole as often as fits its target. The rest comes from one
    more, partial reading: documents in a random order that depends on ``seed``
    and the text's id, whole until the target is met; the last one gives only
    its first words. So a source's ``taken`` adds up to its target, rounded.
    The order is cut into slices, so a source that holds most rows is never
    sorted in one task. Null sources are a source of their own; null and empty
    texts have no words and give none. Rows with equal ids are taken one by one.
    """
    own = ("size", "source_size", "target", "taken")
    place = F.xxhash64("doc_id", F.lit(seed))
    rows = docs.drop(*own).withColumns(
        {"size": word_count(F.col("text")), "_place": place, "_slice": F.pmod(place, F.lit(SLICES))}
    )
    slices = written(rows.groupBy("source", "_slice").agg(F.sum("size").alias("_words")), "mix-slices")
    sizes = slices.groupBy("source").agg(F.sum("_words").alias("source_size"))
    weights = cycled_weights(sizes) if weights is None else weights.select("source", F.col("weight").cast("double"))
    given = weights.withColumnRenamed("source", "_source")
    sizes = fill(sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), share, max_epochs)
    times = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0))
    sizes = sizes.select(
        F.col("source").alias("_source"), "source_size", "target", times.alias("_times"),
        F.round(F.col("target") - times * F.col("source_size")).cast("long").alias("_extra"),
    )
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        slices.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
        .join(sizes, F.col("source").eqNullSafe(F.col("_source")))
        .select("_source", F.col("_slice").alias("_cut"), "source_size", "target", "_times", "_extra", "_before")
    )
    within = Window.partitionBy("source", "_slice").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", F.col("_extra") - before))
    return (
        rows.join(cuts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_cut")))
        .withColumn("taken", F.col("_times") * F.col("size") + part)
        .select(*[c for c in docs.columns if c not in own], *own)
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it was taken.

    A partial reading keeps the text up to the last word taken. Documents
    without words are kept once, as they cost nothing.
    """
    times = F.floor(F.try_divide("taken", "size")).cast("int")
    rest = F.try_mod("taken", "size").cast("int")
    # Pieces are words with the white space after them; one before the first word is a piece too.
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    start = F.array_join(F.slice(pieces, F.lit(1), rest + lead), "")
    whole = F.array_repeat(F.col("text"), times)
    texts = F.when(F.col("size") == 0, F.array("text")).when(rest > 0, F.concat(whole, F.array(start))).otherwise(whole)
    kept = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken")]
    return mixed.withColumn("text", F.explode(texts)).select(*kept)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150% of all words takes from each document."""
    return mix(documents(spark, folder).select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
