"""A complete quarter-hour series of imported energy per meter, with every gap estimated and marked.

Short gaps are bridged by a straight line between the values around them; long
ones are filled with what the meter usually takes at that time of day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions import is_on_slot
from meterwise.operators.quality import dedupe_readings

SLOT_MINUTES = 15
#: Largest believable energy of one interval; counters that glitch report far more.
GREATEST = 1_000_000
#: Longest run of missing slots that is interpolated.
BRIDGED = 8


def minute_of_day(ts: str | Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def usable_energy(readings: DataFrame) -> DataFrame:
    """Each meter's believable imported energy: ``meter_id, ts, kwh``.

    Only the latest version of a reading counts; if that one is off the quarter
    hour, null, negative or too large, no earlier version takes its place.
    """
    latest = dedupe_readings(readings.where(F.col("channel") == "kwh_imp"))
    believable = is_on_slot("ts") & F.col("value").between(0, GREATEST)
    return latest.where(believable).select("meter_id", "ts", F.col("value").cast("double").alias("kwh"))


def complete_energy(readings: DataFrame, bridged: int = BRIDGED) -> DataFrame:
    """One row per meter and quarter hour between its first and last usable reading.

    ``status`` says where ``kwh`` comes from: ``actual`` (a reading), ``interpolated``
    (in a gap of up to ``bridged`` slots), ``typical`` (in a longer one: the mean of the meter's
    readings at that time of day) or ``missing`` (a longer one at a time of day at which the
    meter was never read; ``kwh`` is null). Meters without a usable reading have no rows.

    Repeated readings collapse before the second shuffle, which brings each
    meter's distinct slots together; everything after it stays in place.
    """
    usable = usable_energy(readings).repartition("meter_id")
    order = Window.partitionBy("meter_id").orderBy("ts")
    spaced = usable.select(
        "*", F.lead("ts").over(order).alias("next_ts"), F.lead("kwh").over(order).alias("next_kwh")
    ).withColumn("gap", F.coalesce(F.expr(f"timestampdiff(MINUTE, ts, next_ts) div {SLOT_MINUTES} - 1"), F.lit(0)).cast("int"))
    # Each reading brings the slots that are missing after it.
    step = F.col("step")
    slots = spaced.select("*", F.explode(F.sequence(F.lit(0), F.col("gap"))).alias("step")).withColumn(
        "ts", F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(0), step * SLOT_MINUTES)
    )
    usual = (
        usable.groupBy("meter_id", minute_of_day("ts").alias("minute"))
        .agg(F.avg("kwh").alias("mean"))
        .groupBy("meter_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("minute", "mean"))).alias("usual"))
    )
    typical = F.try_element_at("usual", minute_of_day("ts"))
    short = F.col("gap") <= bridged
    line = F.col("kwh") + (F.col("next_kwh") - F.col("kwh")) * step / (F.col("gap") + 1)
    return slots.join(usual, "meter_id").select(
        "meter_id",
        "ts",
        F.when(step == 0, F.col("kwh")).when(short, line).otherwise(typical).alias("kwh"),
        F.when(step == 0, "actual")
        .when(short, "interpolated")
        .when(typical.isNotNull(), "typical")
        .otherwise("missing")
        .alias("status"),
    )
