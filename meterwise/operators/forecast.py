"""Forecast each meter's energy for the next day from its own past and the daily pattern of all meters.

Most meters have few readings at any one time of day. So the forecast leans
on what meters have in common, the shape of a day, scaled to the meter's own
level, and the more a meter was read at some time of day, the more its own
mean there counts. How fast it does is learned by forecasting the last known day.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions import ntz
from meterwise.operators.energy_series import SLOT_MINUTES, minute_of_day

SLOTS = 24 * 60 // SLOT_MINUTES
#: Slots before and after one that smooth the common shape of a day.
NEAR = 4
#: How many of its own readings the common pattern may weigh against; tried in turn.
WEIGHTS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 128.0)
USUAL_WEIGHT = 8.0


def _slot(ts: str):
    return (minute_of_day(ts) / SLOT_MINUTES).cast("int").alias("slot")


def day_shape(own: DataFrame) -> DataFrame:
    """The common shape of a day, ``slot, shape``: 1 is a meter's mean. One row per slot of the day at most."""
    common = own.where("mean > 0").groupBy("slot").agg(F.sum(F.col("total") / F.col("mean")).alias("total"), F.sum("n").alias("n"))
    away = F.explode(F.sequence(F.lit(-NEAR), F.lit(NEAR))).alias("away")
    weight = NEAR + 1 - F.abs("away")
    return (
        common.select("*", away)
        .groupBy(F.pmod(F.col("slot") + F.col("away"), F.lit(SLOTS)).alias("slot"))
        .agg((F.sum(F.col("total") * weight) / F.sum(F.col("n") * weight)).alias("shape"))
    )


def expected(history: DataFrame) -> DataFrame:
    """What is known about every meter and slot of the day: ``meter_id, slot, total, n, common``.

    ``total`` is the sum of the meter's own ``n`` readings in that slot and ``common`` what
    the shape of all meters' days expects at the meter's level.
    """
    meter = Window.partitionBy("meter_id")
    own = (
        history.groupBy("meter_id", _slot("ts"))
        .agg(F.sum("kwh").alias("total"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean", F.sum("total").over(meter) / F.sum("n").over(meter))
    )
    shape = F.broadcast(day_shape(own))  # 96 rows
    fits = F.coalesce("shape", F.lit(1.0))
    meters = (
        own.join(shape, "slot", "left")
        .groupBy("meter_id")
        .agg(
            (F.sum("total") / F.sum(F.col("n") * F.greatest(fits, F.lit(1e-6)))).alias("level"),
            F.map_from_entries(F.collect_list(F.struct("slot", F.struct("total", "n")))).alias("own"),
        )
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
    )
    seen = F.try_element_at("own", F.col("slot"))
    return meters.join(shape, "slot", "left").select(
        "meter_id",
        "slot",
        F.coalesce(seen["total"], F.lit(0.0)).alias("total"),
        F.coalesce(seen["n"], F.lit(0)).alias("n"),
        (F.col("level") * fits).alias("common"),
    )


def _value(weight: float):
    return (F.col("total") + weight * F.col("common")) / (F.col("n") + weight)


def _best_weight(energy: DataFrame, day: datetime) -> float:
    """The weight that would have forecast ``day`` with the least absolute error."""
    past = expected(energy.where(F.col("ts") <= ntz(day)))
    actual = energy.where((F.col("ts") > ntz(day)) & (F.col("ts") <= ntz(day + timedelta(days=1))))
    tried = actual.withColumn("slot", _slot("ts")).join(past, ["meter_id", "slot"])
    errors = tried.agg(*[F.sum(F.abs(F.col("kwh") - _value(w))) for w in WEIGHTS]).first()
    return USUAL_WEIGHT if errors[0] is None else min(zip(errors, WEIGHTS, strict=True))[1]


def forecast_day(energy: DataFrame, day: datetime) -> DataFrame:
    """Each meter's forecast for the 96 quarter hours that end after ``day`` 00:00: ``meter_id, ts, kwh``.

    ``energy`` has ``meter_id, ts, kwh`` without nulls; nothing after ``day`` 00:00 is
    looked at. Every meter read before has a forecast, also for times of day at
    which it never was.
    """
    history = energy.where(F.col("ts") <= ntz(day))
    weight = _best_weight(history, day - timedelta(days=1))
    # Slot 0 is 00:00, which ends the day.
    minutes = F.when(F.col("slot") == 0, SLOTS).otherwise(F.col("slot")) * SLOT_MINUTES
    ts = ntz(day) + F.make_dt_interval(F.lit(0), F.lit(0), minutes)
    return expected(history).select("meter_id", ts.alias("ts"), _value(weight).alias("kwh"))
