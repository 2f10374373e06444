"""Readings that were sent again: release held meters and repair rows written too early."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions import cut_to_minute
from meterwise.operators.masterdata import enrich_profile
from meterwise.operators.profile import assemble_minutes, profile_series
from meterwise.operators.sinks import to_profile
from meterwise.operators.windows import SERIES, by_minute, several_readings
from meterwise.settings import MEASURES, PROFILE_COLUMNS, SyncSettings

#: The soonest that a run loads an interval: a reading that arrives later than this after its time may miss it.
LOAD_DELAY = SyncSettings.lag_slots * timedelta(minutes=SyncSettings.slot_minutes)


def _judged(window_readings: DataFrame) -> DataFrame:
    """Each series' minute with its last received value, and whether that settles a conflict.

    ``differ``: the readings are not all equal. ``settled``: all have the same
    time and those received last have one value.
    """
    moments = (
        by_minute(window_readings)
        .groupBy(*SERIES, "received_at")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("ts"),
            F.min("value").alias("least"),
            F.max("value").alias("value"),
            F.count("value").alias("filled"),
            F.count(F.lit(1)).alias("rows"),
        )
        .withColumn("several", several_readings())
    )
    series = moments.groupBy(*SERIES).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("ts").alias("ts"),
        F.min("least").alias("least"),
        F.max("value").alias("value"),
        F.sum("filled").alias("filled"),
        F.sum("rows").alias("rows"),
        F.max_by("value", "received_at").alias("last_value"),
        F.max_by("several", "received_at").alias("last_several"),
        F.max("received_at").alias("received_at"),
    )
    return series.select(
        *SERIES,
        "ts",
        F.col("last_value").alias("value"),
        "received_at",
        several_readings().alias("differ"),
        ((F.col("first_ts") == F.col("ts")) & ~F.col("last_several")).alias("settled"),
    )


def corrected_minutes(window_readings: DataFrame) -> DataFrame:
    """``series_minutes`` in which a re-sent reading replaces the earlier ones.

    A conflict remains where readings have different times within the minute,
    or where different values were received last at the same moment.
    """
    return _judged(window_readings).select(
        *SERIES, "ts", "value", (F.col("differ") & ~F.col("settled")).alias("conflict")
    )


def released_meters(window_readings: DataFrame) -> DataFrame:
    """Held meters whose conflicts were all corrected by a re-send.

    ``conflicts`` counts the meter's conflicting series-minutes, ``corrected_at``
    is the latest arrival among their readings.
    """
    return (
        _judged(window_readings)
        .where("differ")
        .groupBy("meter_id")
        .agg(
            F.count(F.lit(1)).alias("conflicts"),
            F.max("received_at").alias("corrected_at"),
            F.min("settled").alias("released"),
        )
        .where("released")
        .drop("released")
    )


def latest_rows(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Profile rows in which the last received reading of a series and minute counts.

    Ties go to the later time, then to the greater value, null lowest. No meter is held,
    so series without a measure in the profile are left out from the start.
    """
    last = F.max(F.struct("received_at", "ts", "value"))
    series = by_minute(readings.where(profile_series())).groupBy(*SERIES).agg(last.alias("last"))
    minutes = assemble_minutes(series.select(*SERIES, "last.ts", "last.value", F.lit(False).alias("conflict")))
    return to_profile(enrich_profile(minutes.where("anchored").drop("anchored", "conflict"), codes))


def late_repairs(
    readings: DataFrame, stored: DataFrame, codes: DataFrame, delay: timedelta = LOAD_DELAY
) -> DataFrame:
    """Profile rows that late readings add or change, compared with the ``stored`` profile.

    ``readings`` are those of intervals that were already loaded. Only minutes
    with a reading that arrived more than ``delay`` after its time can differ,
    so only they are built again. Adds ``added`` (the stored profile lacks the
    row) and ``changed`` (measures that differ, for an added row those filled).
    """
    minute = cut_to_minute("ts")
    late = readings.where(F.col("received_at") > F.col("ts") + F.lit(delay))
    touched = late.select("meter_id", minute.alias("minute")).distinct()
    again = readings.withColumn("minute", minute).join(touched, ["meter_id", "minute"], "left_semi")
    before = stored.select("meter_id", "ts", F.lit(True).alias("_found"), *[F.col(m).alias(f"_{m}") for m in MEASURES])
    differing = F.array_compact(
        F.array(*[F.when(~F.col(m).eqNullSafe(F.col(f"_{m}")), F.lit(m)) for m in MEASURES])
    )
    return (
        latest_rows(again, codes)
        .join(before, ["meter_id", "ts"], "left")
        .select(*PROFILE_COLUMNS, F.col("_found").isNull().alias("added"), differing.alias("changed"))
        .where(F.col("added") | (F.size("changed") > 0))
    )
