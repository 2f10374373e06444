"""Energy and measurement analytics over deduplicated interval readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions import billing_day
from meterwise.operators.quality import dedupe_readings


def _channel(df: DataFrame, channel: str) -> DataFrame:
    return df.where(F.col("channel") == channel)


def daily_energy_by_meter(readings: DataFrame) -> DataFrame:
    """Imported and exported active energy per meter and day, values summed as stored."""
    energy = dedupe_readings(readings).where(F.col("channel").isin("kwh_imp", "kwh_exp"))
    imp, exp = F.col("channel") == "kwh_imp", F.col("channel") == "kwh_exp"
    return energy.groupBy("meter_id", billing_day("ts").alias("day")).agg(
        F.sum(F.when(imp, F.col("value"))).alias("kwh_imp"),
        F.sum(F.when(exp, F.col("value"))).alias("kwh_exp"),
        F.count_if(imp & F.col("value").isNotNull()).alias("intervals"),
    )


def daily_peak_interval(readings: DataFrame) -> DataFrame:
    """Each meter's largest imported-energy interval per day, the earliest on ties."""
    energy = _channel(dedupe_readings(readings), "kwh_imp").where(F.col("value").isNotNull())
    return energy.groupBy("meter_id", billing_day("ts").alias("day")).agg(
        F.max("value").alias("peak"),
        F.min_by("ts", F.struct((-F.col("value")).alias("neg"), F.col("ts"))).alias("peak_ts"),
    )


def top_meters_by_energy(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` meters with the most imported active energy; ties go to the smaller id."""
    totals = (
        _channel(dedupe_readings(readings), "kwh_imp")
        .where(F.col("value").isNotNull())
        .groupBy("meter_id")
        .agg(F.sum("value").alias("total"))
    )
    top = totals.orderBy(F.col("total").desc(), F.col("meter_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("meter_id").asc()))
    return top.select(rank.alias("rank"), "meter_id", "total")


def approx_voltage_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th voltage percentile per meter, all phases and repeats."""
    volts = _channel(readings, "v").where(F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), [0.05, 0.5, 0.95], accuracy)
    return volts.groupBy("meter_id").agg(q.alias("q")).select(
        "meter_id", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def approx_distinct_meters_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct meters reporting per day (HyperLogLog++)."""
    return readings.groupBy(billing_day("ts").alias("day")).agg(
        F.approx_count_distinct("meter_id", rsd).alias("meters")
    )


def voltage_unbalance_daily(readings: DataFrame) -> DataFrame:
    """Daily three-phase voltage unbalance per meter.

    For each interval with all three phase voltages (latest version of each
    reading, non-null), unbalance is the largest deviation of a phase from the
    mean of the three, as a percentage of that mean. Per meter and day:
    intervals counted, mean and maximum unbalance (rounded to 6 decimals).
    """
    volts = dedupe_readings(readings).where(
        (F.col("channel") == "v") & F.col("phase").isin(0, 1, 2) & F.col("value").isNotNull()
    )
    per_phase = [F.max(F.when(F.col("phase") == p, F.col("value").cast("double"))).alias(f"v{p}") for p in range(3)]
    slots = volts.groupBy("meter_id", "ts").agg(*per_phase).where(
        F.col("v0").isNotNull() & F.col("v1").isNotNull() & F.col("v2").isNotNull()
    )
    mean = (F.col("v0") + F.col("v1") + F.col("v2")) / 3
    spread = F.greatest(F.abs(F.col("v0") - mean), F.abs(F.col("v1") - mean), F.abs(F.col("v2") - mean))
    scored = slots.where(mean > 0).withColumn("unbalance", F.lit(100.0) * spread / mean)
    return scored.groupBy("meter_id", billing_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.round(F.avg("unbalance"), 6).alias("mean_unbalance_pct"),
        F.round(F.max("unbalance"), 6).alias("max_unbalance_pct"),
    )


def phase_loss_events(readings: DataFrame) -> DataFrame:
    """Runs of intervals at which a single phase of a three-phase meter had lost its voltage.

    Only times with all three phase voltages count (latest version of each
    reading, non-null). A phase is lost when it is below half the meter's normal
    voltage, the median of all these values, and another phase is not; all three
    low is an outage. ``loaded_intervals`` are those at which current still flowed
    in the lost phase: energy that the meter doesn't measure.
    """
    series = readings.where(F.col("channel").isin("v", "i") & F.col("phase").isin(0, 1, 2))

    def at(channel: str, phase: int):
        return F.max(F.when((F.col("channel") == channel) & (F.col("phase") == phase), F.col("value")))

    phases = [F.struct(F.lit(p).alias("phase"), at("v", p).alias("volts"), at("i", p).alias("amps")) for p in range(3)]
    times = dedupe_readings(series).groupBy("meter_id", "ts").agg(F.array(*phases).alias("phases"))
    counted = times.where(F.forall("phases", lambda p: p["volts"].isNotNull()))
    highest = F.array_max(F.transform("phases", lambda p: p["volts"])).alias("highest")
    rows = counted.select("meter_id", "ts", highest, F.inline("phases"))
    # A meter has one row per time and phase here, however often it sent them.
    half = F.median("volts").over(Window.partitionBy("meter_id")) / 2
    lost = (F.col("volts") < F.col("half")) & (F.col("highest") >= F.col("half"))
    order = Window.partitionBy("meter_id", "phase").orderBy("ts")
    runs = rows.withColumn("half", half).withColumn("lost", lost).withColumn("run", F.count_if(~F.col("lost")).over(order))
    return (
        runs.where("lost")
        .groupBy("meter_id", "phase", "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("intervals"),
            F.count_if(F.col("amps") > 0).alias("loaded_intervals"),
            F.min("volts").alias("lowest"),
        )
        .drop("run")
    )


def low_power_factor_intervals(readings: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Per meter and day: intervals whose all-phase power factor magnitude is below ``threshold``."""
    pf = dedupe_readings(readings).where((F.col("channel") == "pf") & (F.col("phase") == 3) & F.col("value").isNotNull())
    return pf.groupBy("meter_id", billing_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_if(F.abs(F.col("value")) < F.lit(threshold)).alias("low_pf_intervals"),
        F.min("value").alias("min_pf"),
    )
