"""Reading-level jobs over a folder of meter tables.

Scalar conversions applied to every distinct value they would see, filters,
quality reports and energy analytics. Each function takes a session and the
folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions import (
    batch_label as label_of,
    billing_month as billing_period,
    dayfirst_text,
    decimal_text as text_of,
    floor_to_slot as slot_of,
    is_month_end as month_end_of,
    iso_minute_text,
    next_slot as next_slot_of,
    run_cutoff as cutoff_of,
)
from meterwise.operators import energy, patterns, quality
from meterwise.operators.filters import (
    active_meters as active_rows,
    filter_meters as readings_of_meters,
    filter_phase as readings_of_phase,
    filter_time_range as readings_between,
    missing_accounts as accounts_missing,
)
from meterwise.session import new_run_folder
from meterwise.settings import SAMPLE_RUN, SyncSettings
from meterwise.sources.readings import load_readings as load_valid
from meterwise.sources.tables import MeterTables, table_path


def _t(spark: SparkSession, folder: str) -> MeterTables:
    return MeterTables(spark, folder)


# --- time and value conversions ------------------------------------------------


def floor_to_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct reading time floored to its quarter hour."""
    return _t(spark, folder).readings.select("ts").distinct().select("ts", slot_of("ts").alias("slot"))


def run_cutoff(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Cut-off of a run started at each distinct arrival time."""
    nows = _t(spark, folder).readings.select(F.col("received_at").alias("now")).distinct()
    return nows.select("now", cutoff_of("now", settings.slot_minutes, settings.lag_slots).alias("cutoff"))


def next_slot(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """First interval each checkpointed meter still needs."""
    cps = _t(spark, folder).checkpoints.where(F.col("last_ts").isNotNull())
    return cps.select("meter_id", next_slot_of("last_ts", settings.slot_minutes).alias("next_ts"))


def format_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct reading time as ISO and day-first minute text."""
    ts = _t(spark, folder).readings.select("ts").distinct()
    return ts.select("ts", iso_minute_text("ts").alias("iso_text"), dayfirst_text("ts").alias("dayfirst_text"))


def decimal_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct reading value, null included, as plain decimal text."""
    values = _t(spark, folder).readings.select("value").distinct()
    return values.select("value", text_of("value").alias("text"))


def billing_month(spark: SparkSession, folder: str) -> DataFrame:
    """Billing year and month of every distinct reading time."""
    ts = _t(spark, folder).readings.select("ts").distinct()
    year, month = billing_period("ts")
    return ts.select("ts", year.alias("period_year"), month.alias("period_month"))


def is_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each calendar day with readings is the last of its month."""
    days = _t(spark, folder).readings.select(F.to_date("ts").alias("day")).distinct()
    return days.select("day", month_end_of("day").alias("month_end"))


def batch_label(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Folder labels of the slot and cut-off of a run started at each distinct arrival time."""
    nows = _t(spark, folder).readings.select(F.col("received_at").alias("now")).distinct()
    return nows.select(
        "now",
        label_of(slot_of("now", settings.slot_minutes)).alias("slot_label"),
        label_of(cutoff_of("now", settings.slot_minutes, settings.lag_slots)).alias("cutoff_label"),
    )


# --- filters -------------------------------------------------------------------


def active_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription rows that name a meter: the sync's raw work list."""
    return active_rows(_t(spark, folder).subscriptions)


def missing_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Meters with a subscription row lacking a contract account."""
    return accounts_missing(_t(spark, folder).subscriptions)


def filter_time_range(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2023, 6, 1, 0, 0),
    end: datetime = datetime(2023, 6, 1, 23, 45),
) -> DataFrame:
    """Readings within an inclusive time range."""
    return readings_between(_t(spark, folder).readings, start, end)


def filter_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the meters in the hand-picked list."""
    t = _t(spark, folder)
    return readings_of_meters(t.readings, t.meter_list)


def filter_phase(spark: SparkSession, folder: str, phase: int = 0) -> DataFrame:
    """Readings of one phase across all channels."""
    return readings_of_phase(_t(spark, folder).readings, phase)


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid raw readings; invalid rows go to a quarantine folder with their reason."""
    quarantine = new_run_folder(spark, "quarantine")
    return load_valid(spark, table_path(folder, "readings"), quarantine)


# --- quality -------------------------------------------------------------------


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Reading keys sent more than once, with versions and arrival span."""
    return quality.duplicate_readings(_t(spark, folder).readings)


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest received version of every reading key."""
    return quality.dedupe_readings(_t(spark, folder).readings)


def off_grid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Meters stamping readings off the quarter hour."""
    return quality.off_grid_readings(_t(spark, folder).readings)


def anchorless_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes with readings but no phase-A current, which the sync drops."""
    return quality.anchorless_slots(_t(spark, folder).readings)


def meter_completeness_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of quarter hours with a phase-A current reading, per meter."""
    return quality.meter_completeness_daily(_t(spark, folder).readings)


def read_rate_daily(
    spark: SparkSession,
    folder: str,
    first_day: datetime = datetime(2023, 5, 29),
    last_day: datetime = datetime(2023, 6, 2),
) -> DataFrame:
    """Share of subscribed meters read on each day of a range."""
    t = _t(spark, folder)
    return quality.read_rate_daily(t.readings, t.subscriptions, first_day, last_day)


def profile_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing quarter hours in each meter's phase-A current profile."""
    return quality.profile_gaps(_t(spark, folder).readings)


def stale_meters(spark: SparkSession, folder: str, settings: SyncSettings = SAMPLE_RUN) -> DataFrame:
    """Subscribed meters silent for a day before the run's cut-off."""
    t = _t(spark, folder)
    return quality.stale_meters(t.readings, t.subscriptions, settings.cutoff - timedelta(days=1))


def account_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Meters whose subscription rows disagree on the contract account."""
    t = _t(spark, folder)
    return quality.account_conflicts(t.subscriptions, t.meter_points, t.customers)


def unknown_master_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribed meters whose master data is missing, with the reason."""
    t = _t(spark, folder)
    return quality.unknown_master_meters(t.subscriptions, t.meter_points, t.customers, t.devices)


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices recorded against more than one meter point."""
    return quality.shared_devices(_t(spark, folder).meter_points)


# --- energy --------------------------------------------------------------------


def daily_energy_by_meter(spark: SparkSession, folder: str) -> DataFrame:
    """Daily imported and exported active energy per meter."""
    return energy.daily_energy_by_meter(_t(spark, folder).readings)


def daily_peak_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter's largest imported-energy interval of each day."""
    return energy.daily_peak_interval(_t(spark, folder).readings)


def top_meters_by_energy(spark: SparkSession, folder: str) -> DataFrame:
    """The ten meters with the most imported active energy."""
    return energy.top_meters_by_energy(_t(spark, folder).readings)


def approx_voltage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate voltage percentiles per meter."""
    return energy.approx_voltage_quantiles(_t(spark, folder).readings)


def approx_distinct_meters_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of meters reporting per day."""
    return energy.approx_distinct_meters_daily(_t(spark, folder).readings)


def load_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Meters grouped by the shape of their median daily load profile."""
    return patterns.load_shape_clusters(_t(spark, folder).readings)


def consumption_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each interval's imported energy scored against the meter's own pattern."""
    return patterns.consumption_anomalies(_t(spark, folder).readings)


def voltage_unbalance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily three-phase voltage unbalance per meter."""
    return energy.voltage_unbalance_daily(_t(spark, folder).readings)


def phase_loss_events(spark: SparkSession, folder: str) -> DataFrame:
    """When single phases lost their voltage, and whether current still flowed."""
    return energy.phase_loss_events(_t(spark, folder).readings)


def low_power_factor_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter and day, intervals with an all-phase power factor below 0.85."""
    return energy.low_power_factor_intervals(_t(spark, folder).readings)
