"""Sync jobs over a folder of meter tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame. Run parameters default to the sample run the bundled tables are
built around (``SAMPLE_RUN``: started 2023-06-03 12:20, cut-off 12:00); pass
``settings`` for any other run. Jobs that write keep their state in a fresh
folder under the session's shared root and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions import cut_to_minute, dayfirst_text, decimal_text, ntz
from meterwise.operators import profile
from meterwise.operators.corrections import released_meters
from meterwise.operators.filters import work_list
from meterwise.operators.masterdata import enrich_profile, master_codes
from meterwise.operators.quality import dedupe_readings
from meterwise.operators.sinks import (
    ProfileTable,
    SnapshotTable,
    export_csv,
    latest_per_meter as latest_ts_per_meter,
    read_exported_csv,
    route_by_month as route_rows,
    upsert_checkpoints as merge_checkpoints,
)
from meterwise.operators.windows import (
    checkpoint_per_meter as stored_checkpoints,
    classify_arrivals as tag_arrivals,
    default_checkpoint as effective_checkpoints,
    hold_bad_meters as conflicting_meters,
    meters_with_checkpoint as attach_checkpoints,
    plan_windows as windows_for,
    windowed_extract as extract,
)
from meterwise.plans.sync import SyncStore, open_readings, run_sync, sync_batch
from meterwise.session import new_run_folder
from meterwise.settings import SAMPLE_RUN, SyncSettings
from meterwise.sources.meter_list import meter_list_scan as listed_ids
from meterwise.sources.tables import MeterTables


def _windows(t: MeterTables, settings: SyncSettings) -> DataFrame:
    return windows_for(t.subscriptions, t.checkpoints, settings)


def _window_readings(t: MeterTables, settings: SyncSettings) -> DataFrame:
    return extract(t.readings, _windows(t, settings))


# --- windows and state -------------------------------------------------------


def meters_with_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscription row naming a meter, with that meter's checkpoint."""
    t = MeterTables(spark, folder)
    return attach_checkpoints(t.subscriptions, t.checkpoints)


def checkpoint_per_meter(spark: SparkSession, folder: str) -> DataFrame:
    """One stored checkpoint per subscribed meter, null when it has none."""
    t = MeterTables(spark, folder)
    return stored_checkpoints(t.subscriptions, t.checkpoints)


def default_checkpoint(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Effective checkpoint per subscribed meter, the default start for new meters."""
    t = MeterTables(spark, folder)
    return effective_checkpoints(t.subscriptions, t.checkpoints, settings)


def plan_windows(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Read window and kind of every subscribed meter, empty windows included."""
    return _windows(MeterTables(spark, folder), settings)


def windowed_extract(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Each subscribed meter's readings inside its own window."""
    return _window_readings(MeterTables(spark, folder), settings)


def classify_arrivals(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Every reading of a subscribed meter tagged late, due or deferred."""
    t = MeterTables(spark, folder)
    return tag_arrivals(t.readings, _windows(t, settings))


def hold_bad_meters(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Subscribed meters the sync holds back, with their number of conflict groups."""
    return conflicting_meters(_window_readings(MeterTables(spark, folder), settings))


# --- widening views ------------------------------------------------------------


def _view(fn):
    def job(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
        return fn(_window_readings(MeterTables(spark, folder), settings))

    job.__name__ = fn.__name__
    job.__doc__ = f"{fn.__name__.replace('_', ' ').capitalize()} over the run's window readings."
    return job


def _latest_window_readings(t: MeterTables, settings: SyncSettings) -> DataFrame:
    """The window's readings in their latest version, written once: all series are read from there."""
    path = new_run_folder(t.spark, "latest-readings")
    dedupe_readings(_window_readings(t, settings)).write.parquet(path)
    return t.spark.read.parquet(path)


pivot_current = _view(profile.pivot_current)
pivot_voltage = _view(profile.pivot_voltage)
pivot_angle = _view(profile.pivot_angle)
pivot_thd_current = _view(profile.pivot_thd_current)
pivot_thd_voltage = _view(profile.pivot_thd_voltage)
pair_active_energy = _view(profile.pair_active_energy)
pair_reactive_energy = _view(profile.pair_reactive_energy)
join_angle_reactive = _view(profile.join_angle_reactive)
join_energy_voltage = _view(profile.join_energy_voltage)


def join_current_voltage(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Current rows with the voltage of the same meter and minute; a repeated reading counts once."""
    return profile.join_current_voltage(_latest_window_readings(MeterTables(spark, folder), settings))


def assemble_profile(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """All fourteen measures per anchor row by the nested left-join tree, no meter held.

    A repeated reading counts once, in its latest version; only readings at
    different seconds of a minute give several rows.
    """
    return profile.assemble_tree(_latest_window_readings(MeterTables(spark, folder), settings))


def enrich_profile_rows(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Join-tree rows with the device plant number and the master's customer code."""
    t = MeterTables(spark, folder)
    rows = profile.assemble_tree(_latest_window_readings(t, settings))
    return enrich_profile(rows, master_codes(t.meter_points, t.customers, t.devices))


def _scan(channel: str, phase: int | None):
    def job(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
        window = _window_readings(MeterTables(spark, folder), settings)
        pred = F.col("channel") == channel
        pred = pred & (F.col("phase").isNull() if phase is None else F.col("phase") == phase)
        return window.where(pred).select(
            cut_to_minute("ts").alias("ts"), "meter_id", decimal_text("value").alias("value_text")
        )

    job.__doc__ = f"Window readings of {channel} as minute time, meter and plain decimal text."
    return job


scan_kwh_imp = _scan("kwh_imp", None)
scan_kwh_exp = _scan("kwh_exp", None)
scan_kvarh_imp = _scan("kvarh_imp", None)
scan_kvarh_exp = _scan("kvarh_exp", None)
scan_power_factor = _scan("pf", 3)


# --- lookups by instant and the id list ----------------------------------------


def meter_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The hand-picked meter ids as a work list."""
    return listed_ids(MeterTables(spark, folder).meter_list)


def point_lookup(spark: SparkSession, folder: str, instant: datetime = datetime(2023, 6, 1)) -> DataFrame:
    """Imported energy of the listed meters at one exact instant, as day-first and decimal text."""
    t = MeterTables(spark, folder)
    hits = t.readings.where((F.col("channel") == "kwh_imp") & (F.col("ts") == ntz(instant)))
    hits = hits.join(listed_ids(t.meter_list), "meter_id", "left_semi")
    return hits.select(
        dayfirst_text("ts").alias("ts_text"), decimal_text("value").alias("value_text"), "meter_id"
    )


def order_by_time(spark: SparkSession, folder: str, day: datetime = datetime(2023, 6, 1)) -> DataFrame:
    """The listed meters' imported energy over one day in true time order.

    The window is one meter-day of one channel, so a partition stays bounded.
    """
    from pyspark.sql import Window

    t = MeterTables(spark, folder)
    rows = t.readings.where(
        (F.col("channel") == "kwh_imp")
        & (F.col("ts") >= ntz(day))
        & (F.col("ts") < ntz(day + timedelta(days=1)))
    ).join(listed_ids(t.meter_list), "meter_id", "left_semi")
    order = Window.partitionBy("meter_id").orderBy("ts", F.col("value").asc_nulls_last(), "received_at")
    return rows.select(
        "meter_id",
        F.row_number().over(order).alias("position"),
        dayfirst_text("ts").alias("ts_text"),
        decimal_text("value").alias("value_text"),
    )


# --- the sync and its variants -------------------------------------------------


def _codes(t: MeterTables) -> DataFrame:
    return master_codes(t.meter_points, t.customers, t.devices)


def _store(spark: SparkSession, t: MeterTables, label: str, checkpoints: DataFrame | None = None) -> SyncStore:
    return SyncStore(spark, new_run_folder(spark, label), t.checkpoints if checkpoints is None else checkpoints)


def interval_sync(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Run the incremental sync once into a fresh profile table and return that table."""
    t = MeterTables(spark, folder)
    store = _store(spark, t, "interval-sync")
    run_sync(store, t.readings, t.subscriptions, _codes(t), settings)
    return store.profile.read()


def sync_report(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Per-meter window, rows written and status of one sync run."""
    t = MeterTables(spark, folder)
    store = _store(spark, t, "sync-report")
    return run_sync(store, t.readings, t.subscriptions, _codes(t), settings).report


def held_meter_release(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Held meters whose conflicting readings were all corrected, loaded with the corrected values.

    Other meters keep their checkpoints; those with conflicts left stay held.
    """
    t = MeterTables(spark, folder)
    store = _store(spark, t, "release")
    released = store.stage(released_meters(_window_readings(t, settings)), "released")
    run_sync(store, t.readings, released, _codes(t), settings, accept_corrections=True)
    return released


def latest_per_meter(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Newest interval each meter got in one sync run."""
    t = MeterTables(spark, folder)
    rows = sync_batch(t.readings, t.subscriptions, t.checkpoints, _codes(t), settings).rows
    return latest_ts_per_meter(rows)


def upsert_checkpoints(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """The checkpoint table after merging one sync run, written as a new snapshot."""
    t = MeterTables(spark, folder)
    rows = sync_batch(t.readings, t.subscriptions, t.checkpoints, _codes(t), settings).rows
    snapshots = SnapshotTable(spark, new_run_folder(spark, "checkpoints"))
    version = snapshots.write(merge_checkpoints(t.checkpoints, rows))
    return snapshots.read(version)


def route_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Billing period of every anchor minute, written into one folder per period."""
    t = MeterTables(spark, folder)
    anchors = t.readings.where((F.col("channel") == "i") & (F.col("phase") == 0))
    minutes = anchors.select("meter_id", cut_to_minute("ts").alias("ts")).distinct()
    path = new_run_folder(spark, "by-month")
    route_rows(minutes).write.partitionBy("period_year", "period_month").parquet(path)
    return spark.read.parquet(path).select("meter_id", "ts", "period_year", "period_month")


def listed_meter_sync(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """The sync for the hand-picked meter list instead of the subscriptions."""
    t = MeterTables(spark, folder)
    store = _store(spark, t, "listed-sync")
    run_sync(store, t.readings, t.meter_list, _codes(t), settings)
    return store.profile.read()


def rebuild_profile(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Reload the whole profile from all history, ignoring every checkpoint.

    The table is written anew in every period, and the checkpoints are
    rewritten as the newest loaded time per meter.
    """
    t = MeterTables(spark, folder)
    no_checkpoints = t.checkpoints.where(F.lit(False))
    store = _store(spark, t, "rebuild", checkpoints=no_checkpoints)
    planned = sync_batch(t.readings, t.subscriptions, no_checkpoints, _codes(t), settings)
    batch = store.stage(planned.rows, "rebuild")
    store.profile.rebuild(batch)
    store.snapshots.write(latest_ts_per_meter(batch))
    return store.profile.read()


def catch_up_runs(
    spark: SparkSession,
    folder: str,
    first_now: datetime = datetime(2023, 6, 3, 0, 20),
    last_now: datetime = datetime(2023, 6, 3, 12, 20),
    settings: SyncSettings = SAMPLE_RUN,
) -> DataFrame:
    """Quarter-hourly launches over a static source, each resuming from the last one's checkpoints."""
    t = MeterTables(spark, folder)
    store = _store(spark, t, "catch-up")
    codes = store.stage(_codes(t), "codes")
    meters = store.stage(work_list(t.subscriptions), "work-list")
    # Checkpoints never fall and cut-offs only grow, so every run's window lies
    # inside [first window start, last cut-off] of its meter: read that once.
    reach = windows_for(meters, t.checkpoints, settings.at(last_now))
    source = store.stage(extract(t.readings, reach), "readings-in-reach")
    now = first_now
    while now <= last_now:
        run = run_sync(store, source, meters, codes, settings.at(now))
        if now == first_now:
            # The first run meets all old conflicts; their meters are retried without reading all history each time.
            source = store.stage(open_readings(source, run.minutes), "open-readings")
        now += settings.slot
    return store.profile.read()


def sync_recovery_rerun(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """A run stopped after its append and before its checkpoints, then rerun to completion.

    The interrupted run has appended its whole batch; the rerun plans the same
    windows again, adds no row twice and advances the checkpoints, leaving
    exactly what one clean run leaves.
    """
    t = MeterTables(spark, folder)
    store = _store(spark, t, "recovery")
    codes = _codes(t)
    meters = work_list(t.subscriptions)
    run_sync(store, t.readings, meters, codes, settings, save_checkpoints=False)
    run_sync(store, t.readings, meters, codes, settings)
    return store.profile.read()


def append_profile(
    spark: SparkSession,
    folder: str,
    first_now: datetime = datetime(2023, 6, 3, 10, 20),
    settings: SyncSettings = SAMPLE_RUN,
) -> DataFrame:
    """Append a later run's batch to a target holding an earlier run, twice.

    Both batches start from the given checkpoints, so they overlap; rows of
    the second whose ``(meter_id, ts)`` is already stored are dropped, and the
    repeated append adds nothing.
    """
    t = MeterTables(spark, folder)
    codes = _codes(t)
    target = ProfileTable(spark, new_run_folder(spark, "append") + "/profile")
    store = _store(spark, t, "append-batches")
    first = sync_batch(t.readings, t.subscriptions, t.checkpoints, codes, settings.at(first_now))
    second = sync_batch(t.readings, t.subscriptions, t.checkpoints, codes, settings)
    earlier = store.stage(first.rows, "earlier")
    later = store.stage(second.rows, "later")
    target.append(earlier, first.stats.lo, first.stats.hi)
    target.append(later, second.stats.lo, second.stats.hi)
    target.append(later, second.stats.lo, second.stats.hi)
    return target.read()


def profile_csv_export(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Export one run's rows as headed CSV in a folder named after its cut-off, read back as text."""
    t = MeterTables(spark, folder)
    rows = sync_batch(t.readings, t.subscriptions, t.checkpoints, _codes(t), settings).rows
    out = f"{new_run_folder(spark, 'export')}/{settings.cutoff.strftime('%Y%m%d%H%M')}"
    export_csv(rows, out)
    return read_exported_csv(spark, out)


def monthly_energy_by_account(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Monthly energy per contract account from the rows one sync run loads."""
    t = MeterTables(spark, folder)
    rows = sync_batch(t.readings, t.subscriptions, t.checkpoints, _codes(t), settings).rows
    return (
        rows.where(F.col("contract_account").isNotNull())
        .groupBy("contract_account", "period_year", "period_month")
        .agg(
            F.sum("kwh_imp").alias("kwh_imp"),
            F.sum("kwh_exp").alias("kwh_exp"),
            F.countDistinct("meter_id").alias("meters"),
            F.count(F.lit(1)).alias("intervals"),
        )
    )
