"""Load-shape grouping and anomaly scoring against each meter's own pattern.

Both work on deduplicated imported energy and on the slot of day (0 to 95) a
reading closes. Medians rather than means keep counter glitches (negative
values, values near 10^14) from distorting a meter's pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.operators.quality import dedupe_readings
from meterwise.operators.sizing import sized

SLOTS_PER_DAY = 96


def _slot_of_day(ts: str = "ts"):
    """The slot of day that an interval covers; ``ts`` is its end."""
    inside = F.col(ts) - F.expr("INTERVAL 1 SECOND")
    return F.hour(inside) * 4 + F.floor(F.minute(inside) / 15)


def energy_by_slot(readings: DataFrame) -> DataFrame:
    """Deduplicated, non-null imported energy with the slot of day it belongs to."""
    return (
        dedupe_readings(readings)
        .where((F.col("channel") == "kwh_imp") & F.col("value").isNotNull())
        .select("meter_id", "ts", F.col("value").cast("double").alias("kwh"), _slot_of_day().alias("slot"))
    )


def daily_shape(readings: DataFrame) -> DataFrame:
    """Per meter: the median energy of each slot of day, as shares of the day's total.

    A meter has one row per slot it reported; slots never reported are absent.
    """
    medians = energy_by_slot(readings).groupBy("meter_id", "slot").agg(
        F.percentile_approx(F.greatest("kwh", F.lit(0.0)), 0.5, 1000).alias("median_kwh"),
        F.count(F.lit(1)).alias("days"),
    )
    total = F.sum("median_kwh").over(Window.partitionBy("meter_id"))
    return medians.withColumn("share", F.when(total > 0, F.col("median_kwh") / total).otherwise(F.lit(0.0)))


def load_shape_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group meters by the shape of their median daily load profile (k-means on shares).

    Output per meter: its ``cluster``, the slot of day with the largest share
    (``peak_slot``), the share of energy between 00:00 and 06:00
    (``night_share``) and the number of slots of day it reported.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    shape = sized(daily_shape(readings))
    # A slot never reported says nothing about a meter: it gets the share that meters have there on
    # average, and the meter's own shares make up the rest.
    usual = shape.groupBy("slot").agg(F.avg("share").alias("usual"))
    usual = usual.withColumn("usual", F.col("usual") / F.sum("usual").over(Window.partitionBy()))
    covered = F.sum("usual").over(Window.partitionBy("meter_id"))
    filled = shape.join(usual, "slot").withColumn("share", F.col("share") * covered)
    wide = filled.groupBy("meter_id").pivot("slot", list(range(SLOTS_PER_DAY))).agg(F.first("share"))
    slot_cols = [str(s) for s in range(SLOTS_PER_DAY)]
    wide = wide.fillna({str(r["slot"]): r["usual"] or 0.0 for r in usual.collect()}).fillna(0.0, subset=slot_cols)
    features = sized(wide)
    if features.isEmpty():
        labelled = features.select("meter_id", F.lit(0).alias("cluster"))
    else:
        assembled = VectorAssembler(inputCols=slot_cols, outputCol="features").transform(features)
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
        labelled = model.transform(assembled).select("meter_id", "cluster")
    summary = shape.groupBy("meter_id").agg(
        F.max_by("slot", F.struct("share", -F.col("slot"))).alias("peak_slot"),
        F.sum(F.when(F.col("slot") < 24, F.col("share")).otherwise(0.0)).alias("night_share"),
        F.count(F.lit(1)).alias("slots_reported"),
    )
    return labelled.join(summary, "meter_id").select(
        "meter_id", F.col("cluster").cast("int").alias("cluster"), "peak_slot", "night_share", "slots_reported"
    )


def consumption_anomalies(readings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each interval's imported energy against the meter's own slot-of-day pattern.

    ``expected`` is the median of the meter's values in that slot of day. The
    spread is the median absolute deviation (MAD) over all of the meter's slots:
    a slot has too few values to tell its level and its spread. ``score`` is the
    modified z-score 0.6745 * (value - expected) / MAD, and ``anomaly`` marks
    |score| above ``threshold``. With a zero spread any departure counts.
    """
    energy = energy_by_slot(readings)
    expected = F.median("kwh").over(Window.partitionBy("meter_id", "slot"))
    deviation = F.col("kwh") - F.col("expected")
    scored = energy.withColumn("expected", expected).withColumn("deviation", deviation)
    scored = scored.withColumn("mad", F.median(F.abs("deviation")).over(Window.partitionBy("meter_id")))
    score = F.when(F.col("mad") > 0, F.lit(0.6745) * F.col("deviation") / F.col("mad")).otherwise(
        F.when(F.col("deviation") == 0, F.lit(0.0)).otherwise(F.signum("deviation") * F.lit(float("inf")))
    )
    return scored.select(
        "meter_id",
        "ts",
        F.col("kwh").alias("kwh_imp"),
        "expected",
        score.alias("score"),
        (F.abs(score) > threshold).alias("anomaly"),
    )
