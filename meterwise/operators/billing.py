"""Monthly billing figures under a time-of-use tariff."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions import billing_day, billing_month
from meterwise.operators.energy_series import minute_of_day


@dataclass(frozen=True)
class Tariff:
    """When energy costs more: on ``days`` (0 is Monday) from ``start`` until before ``end``, but not on ``holidays``."""

    days: tuple[int, ...] = (0, 1, 2, 3, 4)
    start: time = time(9)
    end: time = time(22)
    holidays: tuple[date, ...] = ()

    def on_peak(self, ts: str) -> Column:
        """Whether an interval is on-peak. It belongs to the minute before its end, so 00:00 closes a day."""
        day = billing_day(ts)
        minute = minute_of_day(F.col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1)))
        first, last = (t.hour * 60 + t.minute for t in (self.start, self.end))
        peak = F.weekday(day).isin(*self.days) & (minute >= first) & (minute < last)
        return peak & ~day.isin(*self.holidays) if self.holidays else peak


def tariff_billing(energy: DataFrame, accounts: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Energy by tariff period and highest joint demand of each account and month.

    ``energy`` has ``meter_id, ts, kwh, status`` and ``accounts`` has ``meter_id,
    contract_account``; meters without an account and slots without energy are left
    out. ``estimated_kwh`` is the part that wasn't read. ``max_demand`` is the most
    that all meters of the account took together in one interval, at ``max_demand_ts``
    (the latest such interval); meters that peak at different times don't add up.
    """
    year, month = billing_month("ts")
    known = accounts.where("contract_account is not null").select("meter_id", "contract_account").distinct()
    period = ["contract_account", "period_year", "period_month"]
    rows = (
        energy.where("kwh is not null")
        .withColumns({"period_year": year, "period_month": month})
        # The first interval of a meter's month stands for the meter, which saves a distinct count.
        .withColumn("first_ts", F.min("ts").over(Window.partitionBy("meter_id", "period_year", "period_month")))
        .join(known, "meter_id")
    )
    peak = tariff.on_peak("ts")
    joint = rows.groupBy(*period, "ts").agg(
        F.sum("kwh").alias("kwh"),
        F.sum(F.when(F.col("status") != "actual", F.col("kwh")).otherwise(0.0)).alias("estimated"),
        F.count_if(F.col("ts") == F.col("first_ts")).alias("meters"),
    )
    highest = F.max(F.struct("kwh", "ts"))
    return joint.groupBy(*period).agg(
        F.sum(F.when(peak, F.col("kwh")).otherwise(0.0)).alias("on_peak_kwh"),
        F.sum(F.when(peak, 0.0).otherwise(F.col("kwh"))).alias("off_peak_kwh"),
        F.sum("estimated").alias("estimated_kwh"),
        highest["kwh"].alias("max_demand"),
        highest["ts"].alias("max_demand_ts"),
        F.sum("meters").alias("meters"),
    )
