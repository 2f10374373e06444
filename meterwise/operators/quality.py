"""Reading quality: repeats, clock drift, dropped minutes, completeness and gaps."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions import billing_day, cut_to_minute, is_on_slot, ntz

KEY = ["meter_id", "ts", "channel", "phase"]


def _anchor(df: DataFrame):
    return (F.col("channel") == "i") & (F.col("phase") == 0)


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Reading keys sent more than once: copies, distinct values and arrival span.

    A null value counts as one value of its own; a null phase matches a null phase.
    Copies meet by meter and time, so that versions are counted without a second shuffle.
    """
    return (
        readings.repartition("meter_id", "ts")
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.countDistinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """The latest received version of every reading key.

    Ties on arrival go to the greatest value, a number before a null.
    """
    order = F.struct(F.col("received_at"), F.col("value").isNotNull(), F.col("value"))
    latest = readings.groupBy(*KEY).agg(F.max_by(F.struct("value", "received_at"), order).alias("pick"))
    return latest.select(*KEY, "pick.value", "pick.received_at")


def off_grid_readings(readings: DataFrame) -> DataFrame:
    """Meters stamping readings off the quarter hour, with how many of their rows are."""
    return (
        readings.groupBy("meter_id")
        .agg(F.count_if(~is_on_slot("ts")).alias("off_grid"), F.count(F.lit(1)).alias("total"))
        .where(F.col("off_grid") > 0)
    )


def anchorless_slots(readings: DataFrame) -> DataFrame:
    """Per meter, minutes with readings but no phase-A current, and the readings lost in them."""
    minutes = readings.groupBy("meter_id", cut_to_minute("ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_anchor(readings)).alias("anchors")
    )
    return (
        minutes.where(F.col("anchors") == 0)
        .groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("minutes"), F.sum("rows").alias("lost_readings"))
    )


def present_slots(readings: DataFrame) -> DataFrame:
    """Distinct on-slot times with a phase-A current reading, per meter."""
    return readings.where(_anchor(readings) & is_on_slot("ts")).select("meter_id", "ts").distinct()


def meter_completeness_daily(readings: DataFrame, slots_per_day: int = 96) -> DataFrame:
    """Share of each day's quarter hours with a phase-A current reading, per meter."""
    return (
        present_slots(readings)
        .groupBy("meter_id", billing_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("slots"))
        .withColumn("completeness", F.col("slots") / F.lit(float(slots_per_day)))
    )


def read_rate_daily(readings: DataFrame, subscriptions: DataFrame, first_day: datetime, last_day: datetime) -> DataFrame:
    """Share of subscribed meters with any phase-A current reading, per day in a range."""
    from meterwise.operators.filters import work_list

    subscribed = work_list(subscriptions)
    spark = readings.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(ntz(first_day)), F.to_date(ntz(last_day)))).alias("day")
    )
    # A day ends with the interval stamped 00:00 of the next; these bounds reach the scan.
    start, end = (datetime.combine(d.date(), time.min) for d in (first_day, last_day))
    in_reach = (F.col("ts") >= ntz(start)) & (F.col("ts") < ntz(end + timedelta(days=1, minutes=1)))
    read = (
        readings.where(_anchor(readings) & in_reach)
        .select("meter_id", billing_day("ts").alias("day"))
        .where(F.col("day").between(F.to_date(ntz(first_day)), F.to_date(ntz(last_day))))
        .distinct()
        .join(subscribed, "meter_id", "left_semi")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("meters_read"))
    )
    # One number, computed by one small aggregate and used as a literal.
    total = subscribed.count()
    meters_read = F.coalesce("meters_read", F.lit(0)).cast("long")
    return days.join(read, "day", "left").select(
        "day",
        meters_read.alias("meters_read"),
        F.lit(total).cast("long").alias("meters_subscribed"),
        (meters_read / F.lit(total) if total else F.lit(None).cast("double")).alias("read_rate"),
    )


def profile_gaps(readings: DataFrame, minutes: int = 15) -> DataFrame:
    """Runs of missing quarter hours between each meter's first and last present slot.

    Each meter's distinct slots are ordered once; a partition holds at most one
    row per quarter hour of the meter's history.
    """
    slot = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    order = Window.partitionBy("meter_id").orderBy("ts")
    spaced = present_slots(readings).withColumn("prev", F.lag("ts").over(order))
    gaps = spaced.where(F.col("prev").isNotNull() & (F.col("ts") > F.col("prev") + slot))
    span = F.expr("timestampdiff(MINUTE, prev, ts)")
    return gaps.select(
        "meter_id",
        (F.col("prev") + slot).alias("gap_start"),
        (F.col("ts") - slot).alias("gap_end"),
        (span / minutes - 1).cast("long").alias("slots"),
    )


def stale_meters(readings: DataFrame, subscriptions: DataFrame, silent_since: datetime) -> DataFrame:
    """Subscribed meters with no reading after ``silent_since``, and when each was last seen."""
    from meterwise.operators.filters import work_list

    seen = readings.groupBy("meter_id").agg(F.max("ts").alias("last_seen"))
    return (
        work_list(subscriptions)
        .join(seen, "meter_id", "left")
        .where(F.col("last_seen").isNull() | (F.col("last_seen") <= ntz(silent_since)))
        .select("meter_id", "last_seen")
    )


def account_conflicts(subscriptions: DataFrame, meter_points: DataFrame, customers: DataFrame) -> DataFrame:
    """Meters whose subscription rows carry two or more distinct accounts, with the master's code."""
    from meterwise.operators.masterdata import meter_customer

    accounts = (
        subscriptions.where(F.col("meter_id").isNotNull() & F.col("contract_account").isNotNull())
        .select("meter_id", "contract_account")
        .distinct()
        .groupBy("meter_id")
        .agg(F.sort_array(F.collect_list("contract_account")).alias("accounts"))
        .where(F.size("accounts") >= 2)
    )
    codes = meter_customer(meter_points, customers).groupBy("meter_id").agg(F.min("customer_code").alias("master_code"))
    return accounts.join(codes, "meter_id", "left").select("meter_id", "accounts", "master_code")


def unknown_master_meters(
    subscriptions: DataFrame, meter_points: DataFrame, customers: DataFrame, devices: DataFrame
) -> DataFrame:
    """Why a subscribed meter's rows would carry null codes: one row per reason."""
    from meterwise.operators.filters import work_list

    points = (
        meter_points.join(customers.select("customer_id", F.lit(True).alias("has_customer")), "customer_id", "left")
        .join(devices.select("device_id", F.lit(True).alias("has_device")), "device_id", "left")
        .select("meter_id", F.lit(True).alias("known"), "has_customer", "has_device")
    )
    flagged = work_list(subscriptions).join(points, "meter_id", "left")
    reasons = F.array(
        F.when(F.col("known").isNull(), F.lit("no_meter_point")),
        F.when(F.col("known") & F.col("has_customer").isNull(), F.lit("no_customer")),
        F.when(F.col("known") & F.col("has_device").isNull(), F.lit("no_device")),
    )
    return flagged.select("meter_id", F.explode(F.array_compact(reasons)).alias("reason"))


def shared_devices(meter_points: DataFrame) -> DataFrame:
    """Devices recorded against more than one meter point."""
    return (
        meter_points.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("meters"))
        .where(F.col("meters") >= 2)
    )
