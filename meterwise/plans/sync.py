"""The incremental interval sync.

One run, for every work-list meter at once:

1. plan each meter's window from its checkpoint (``plan_windows``);
2. read the readings inside the windows as one range join;
3. collapse exact repeats, widen to one row per meter and minute, and hold
   back meters with two different readings of one series in one minute;
4. enrich with master data and route each row to its billing month;
5. stage the minute table, append the rows to the profile table without
   duplicating a ``(meter_id, ts)``, then advance the written meters'
   checkpoints.

Checkpoints are computed from the whole staged batch, stored before or not, so a
rerun after a crash between the append and the checkpoint write still
advances them, and adds no row twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions import cut_to_minute
from meterwise.operators.corrections import corrected_minutes
from meterwise.operators.masterdata import enrich_profile
from meterwise.operators.profile import assemble_minutes, mark_held
from meterwise.operators.sinks import ProfileTable, SnapshotTable, to_profile, upsert_checkpoints
from meterwise.operators.windows import WindowStats, plan_windows, series_minutes, window_stats, windowed_extract
from meterwise.settings import SyncSettings


@dataclass
class SyncBatch:
    """What one run would load.

    ``minutes`` has one row per meter and minute with readings, flagged
    ``anchored`` and ``held``; ``rows`` are the profile rows it yields.
    """

    minutes: DataFrame
    windows: DataFrame
    stats: WindowStats
    codes: DataFrame

    @property
    def rows(self) -> DataFrame:
        return rows_of(self.minutes, self.codes)


def rows_of(minutes: DataFrame, codes: DataFrame) -> DataFrame:
    """Profile rows from a minute table: anchored minutes of meters not held."""
    loaded = minutes.where(F.col("anchored") & ~F.col("held")).drop("anchored", "conflict", "held")
    return to_profile(enrich_profile(loaded, codes))


def widen(window_readings: DataFrame, accept_corrections: bool = False) -> DataFrame:
    """The minute table of a set of window readings.

    With ``accept_corrections``, a reading that was sent again replaces the
    earlier ones, so only meters with conflicts left are held.
    """
    series = corrected_minutes if accept_corrections else series_minutes
    return mark_held(assemble_minutes(series(window_readings)))


def sync_batch(
    readings: DataFrame,
    meters: DataFrame,
    checkpoints: DataFrame,
    codes: DataFrame,
    settings: SyncSettings,
    accept_corrections: bool = False,
) -> SyncBatch:
    """What one run loads, without writing anything."""
    windows = plan_windows(meters, checkpoints, settings)
    stats = window_stats(windows)
    minutes = widen(windowed_extract(readings, windows, stats), accept_corrections)
    return SyncBatch(minutes, windows, stats, codes)


def sync_report(windows: DataFrame, minutes: DataFrame, stored: DataFrame) -> DataFrame:
    """Per-meter outcome of a run: window, rows written, newest time and status.

    ``minutes`` is the run's minute table and ``stored`` the ``meter_id, ts`` that were
    in the profile before. status is ``up_to_date`` when the window is empty, ``held``
    when the meter had conflicting readings, ``loaded`` when its rows are in the
    table, else ``no_data``.
    """
    known = minutes.join(stored.select("meter_id", "ts", F.lit(True).alias("known")), ["meter_id", "ts"], "left")
    loaded = F.col("anchored") & ~F.col("held")
    meters = known.groupBy("meter_id").agg(
        F.max("held").alias("is_held"),
        F.max(F.when(loaded, F.col("ts"))).alias("max_ts"),
        F.count_if(loaded & F.col("known").isNull()).alias("rows_written"),
    )
    return windows.join(meters, "meter_id", "left").select(
        "meter_id",
        "lo",
        "hi",
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        "max_ts",
        F.when(F.col("lo") > F.col("hi"), "up_to_date")
        .when(F.col("is_held"), "held")
        .when(F.col("max_ts").isNotNull(), "loaded")
        .otherwise("no_data")
        .alias("status"),
    )


class SyncStore:
    """State of one sync deployment under a shared folder.

    ``profile`` is the month-partitioned target, ``checkpoints`` the versioned
    checkpoint snapshots (the given initial table until the first write),
    ``reports`` one snapshot per run with each meter's outcome, and ``staging``
    holds each run's materialised minute table.
    """

    def __init__(self, spark: SparkSession, root: str, initial_checkpoints: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.profile = ProfileTable(spark, f"{self.root}/profile")
        self.snapshots = SnapshotTable(spark, f"{self.root}/checkpoints")
        self.reports = SnapshotTable(spark, f"{self.root}/reports")
        self.initial_checkpoints = initial_checkpoints
        self._staged = 0
        self._run = uuid.uuid4().hex[:8]

    def checkpoints(self) -> DataFrame:
        """The current checkpoints, pinned to the newest committed snapshot."""
        latest = self.snapshots.read()
        return self.initial_checkpoints if latest is None else latest

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once under the staging folder and read it back.

        The written copy cuts the lineage and survives lost executors; every
        later step of the run reads it instead of recomputing.
        """
        self._staged += 1
        path = f"{self.root}/staging/{label}-{self._run}-{self._staged:05d}"
        df.write.mode("error").parquet(path)
        return self.spark.read.parquet(path)


@dataclass
class SyncRun:
    batch: DataFrame
    report: DataFrame
    minutes: DataFrame


def open_readings(source: DataFrame, minutes: DataFrame) -> DataFrame:
    """The readings of an unchanging source that can still matter after a run with this minute table.

    A held meter keeps its checkpoint, so its next windows hold the same conflict and it
    stays held whatever else they hold: of its readings only those of the conflicting
    minutes are left. Readings of other meters all stay.
    """
    held = minutes.where("held")
    conflicts = held.where("conflict").select("meter_id", F.col("ts").alias("minute"))
    again = source.withColumn("minute", cut_to_minute("ts")).join(conflicts, ["meter_id", "minute"], "left_semi")
    others = source.join(held.select("meter_id").distinct(), "meter_id", "left_anti")
    return others.select(*source.columns).unionByName(again.select(*source.columns))


def run_sync(
    store: SyncStore,
    readings: DataFrame,
    meters: DataFrame,
    codes: DataFrame,
    settings: SyncSettings,
    *,
    save_checkpoints: bool = True,
    accept_corrections: bool = False,
    held: DataFrame | None = None,
) -> SyncRun:
    """Run the sync once against a store: stage, append, advance checkpoints.

    With ``save_checkpoints=False`` the run stops after the append, as a run
    that failed before saving its checkpoints would. ``accept_corrections``
    loads meters whose conflicting readings were all corrected by a re-send.
    A run that saves its checkpoints also stores its report. ``held`` are windows
    ``meter_id, lo, hi`` of further meters that are known to be held: they are reported,
    not read.
    """
    checkpoints = store.checkpoints()
    planned = sync_batch(readings, meters, checkpoints, codes, settings, accept_corrections)
    label = settings.cutoff.strftime("%Y%m%d%H%M")
    minutes = store.stage(planned.minutes, f"minutes-{label}")
    batch = rows_of(minutes, codes)
    # Stored rows can only collide within the times that have readings.
    lo, hi = minutes.agg(F.min("ts"), F.max("ts")).first()
    stored = minutes.select("meter_id", "ts").where(F.lit(False))
    if lo is not None:
        stored = store.profile.keys_between(lo, hi)  # as they are before the append
        store.profile.append(batch, lo, hi)
    report = sync_report(planned.windows, minutes, stored)
    if held is not None:
        known = held.select("meter_id", "lo", "hi", F.lit(0).alias("rows_written"), F.lit("held").alias("status"))
        report = report.unionByName(known, allowMissingColumns=True)
    if save_checkpoints:
        report = store.reports.read(store.reports.write(report))
        newest = report.where("max_ts is not null").select("meter_id", F.col("max_ts").alias("ts"))
        store.snapshots.write(upsert_checkpoints(checkpoints, newest))
    return SyncRun(batch, report, minutes)
