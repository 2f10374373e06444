"""Per-meter read windows and the readings inside them.

Each work-list meter reads from one slot after its checkpoint up to the run's
cut-off, both ends included. A meter without a checkpoint starts from the
default start. Progress is tracked per meter, so a meter that was silent for a
week catches up in one run and late rows at or below a checkpoint are never
read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions import cut_to_minute, next_slot, ntz
from meterwise.operators.filters import work_list
from meterwise.operators.sizing import sized
from meterwise.settings import SyncSettings


def meters_with_checkpoint(subscriptions: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Each subscription row that names a meter, with that meter's checkpoint."""
    stored = checkpoints.groupBy("meter_id").agg(F.max("last_ts").alias("last_ts"))
    return (
        subscriptions.where(F.col("meter_id").isNotNull())
        .join(stored, "meter_id", "left")
        .select("meter_id", "contract_account", "last_ts")
    )


def checkpoint_per_meter(meters: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """One stored checkpoint per work-list meter (the latest), null when none."""
    stored = checkpoints.groupBy("meter_id").agg(F.max("last_ts").alias("last_ts"))
    return work_list(meters).join(stored, "meter_id", "left").select("meter_id", "last_ts")


def default_checkpoint(meters: DataFrame, checkpoints: DataFrame, settings: SyncSettings) -> DataFrame:
    """Effective checkpoint per work-list meter, the default start for new meters."""
    return checkpoint_per_meter(meters, checkpoints).select(
        "meter_id", F.coalesce("last_ts", ntz(settings.default_start)).alias("last_ts")
    )


def plan_windows(meters: DataFrame, checkpoints: DataFrame, settings: SyncSettings) -> DataFrame:
    """Read window ``[lo, hi]`` and kind of every work-list meter, empty ones included.

    kind is ``first_load`` without a checkpoint, else ``up_to_date`` (lo > hi),
    ``steady`` (one slot) or ``catch_up``.
    """
    hi = ntz(settings.cutoff)
    stored = checkpoint_per_meter(meters, checkpoints)
    lo = next_slot(F.coalesce("last_ts", ntz(settings.default_start)), settings.slot_minutes)
    return stored.select(
        "meter_id",
        lo.alias("lo"),
        hi.alias("hi"),
        F.when(F.col("last_ts").isNull(), "first_load")
        .when(lo > hi, "up_to_date")
        .when(lo == hi, "steady")
        .otherwise("catch_up")
        .alias("kind"),
    )


@dataclass(frozen=True)
class WindowStats:
    """Earliest open ``lo``, latest ``hi`` and number of open windows."""

    lo: object
    hi: object
    count: int


def window_stats(windows: DataFrame) -> WindowStats:
    """One small aggregate giving the bounds to push down.

    A window counts from its start also if earlier runs found no reading in it:
    readings can show up in the source long after they were received, so neither
    their own time nor ``received_at`` tells which of them are new.
    """
    due = windows.where(F.col("lo") <= F.col("hi"))
    return WindowStats(*due.agg(F.min("lo"), F.max("hi"), F.count(F.lit(1))).first())


def windowed_extract(readings: DataFrame, windows: DataFrame, stats: WindowStats | None = None) -> DataFrame:
    """Readings of each meter inside its own window, as one range join.

    The per-meter bounds come from a join and cannot reach the scan, so the
    earliest ``lo`` and the latest ``hi`` are pushed into the readings scan as
    literals. The window table has one row per meter and is written first, so
    Spark broadcasts it or shuffles on the meter id by its size in bytes.
    """
    stats = stats or window_stats(windows)
    if stats.count == 0:
        return readings.where(F.lit(False))
    scan = readings.where(F.col("ts").between(ntz(stats.lo), ntz(stats.hi)))
    side = sized(windows.where(F.col("lo") <= F.col("hi")).select("meter_id", "lo", "hi"))
    joined = scan.join(side, "meter_id", "inner").where(F.col("ts").between(F.col("lo"), F.col("hi")))
    return joined.select(*readings.columns)


def classify_arrivals(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Tag each reading of a work-list meter as ``late``, ``due`` or ``deferred``.

    late: below the window (at or before the checkpoint, never to be read);
    due: inside it; deferred: after the cut-off, for a later run.
    """
    side = sized(windows.select("meter_id", "lo", "hi"))
    return readings.join(side, "meter_id", "inner").select(
        "meter_id",
        "ts",
        "channel",
        "phase",
        "received_at",
        F.when(F.col("ts") < F.col("lo"), "late")
        .when(F.col("ts") <= F.col("hi"), "due")
        .otherwise("deferred")
        .alias("outcome"),
    )


SERIES = ["meter_id", "minute", "channel", "phase"]


def by_minute(readings: DataFrame) -> DataFrame:
    """Readings with their ``minute``, those of one meter and minute in one partition.

    Series and whole minutes are both built there, so each reading is shuffled once,
    as it is: narrower than the extremes and counts that are taken from it.
    """
    return readings.withColumn("minute", cut_to_minute("ts")).repartition("meter_id", "minute")


def series_minutes(window_readings: DataFrame) -> DataFrame:
    """One row per meter, minute, channel and phase, with its reading.

    Rows equal in meter, time, channel, phase and value are one reading; the
    arrival time does not distinguish them. ``conflict`` tells whether the
    series has two different readings in that minute; if not, ``ts`` and
    ``value`` are its reading's.

    Only extremes and counts are kept, so a meter that sends its readings over
    and over gives no more rows than any other.
    """
    return (
        by_minute(window_readings.select("meter_id", "ts", "channel", "phase", "value"))
        .groupBy(*SERIES)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("ts"),
            F.min("value").alias("least"),
            F.max("value").alias("value"),
            F.count("value").alias("filled"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(*SERIES, "ts", "value", several_readings().alias("conflict"))
    )


def several_readings() -> Column:
    """Whether rows with these extremes and counts hold different times or values; null equals null."""
    values = F.col("filled").between(1, F.col("rows") - 1) | F.coalesce(F.col("least") != F.col("value"), F.lit(False))
    return (F.col("first_ts") != F.col("ts")) | values


def hold_bad_meters(window_readings: DataFrame) -> DataFrame:
    """Meters whose window holds two different readings of one series in one minute.

    Such readings cannot both be loaded, so the sync holds the meter back;
    ``conflicts`` counts its conflicting series-minutes.
    """
    return (
        series_minutes(window_readings)
        .where("conflict")
        .groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("conflicts"))
    )
