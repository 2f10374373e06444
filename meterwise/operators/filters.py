"""Row filters of the sync and the backfill."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions import ntz


def active_meters(subscriptions: DataFrame) -> DataFrame:
    """Subscription rows that name a meter; repeats stay repeated."""
    return subscriptions.where(F.col("meter_id").isNotNull())


def work_list(meters: DataFrame) -> DataFrame:
    """Distinct non-null meter ids of a subscription table or an id list."""
    return meters.select("meter_id").where(F.col("meter_id").isNotNull()).distinct()


def missing_accounts(subscriptions: DataFrame) -> DataFrame:
    """Distinct meters with at least one row whose account is null.

    An empty or blank account is a value, not a missing one.
    """
    return (
        subscriptions.where(F.col("meter_id").isNotNull() & F.col("contract_account").isNull())
        .select("meter_id")
        .distinct()
    )


def filter_time_range(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Readings with ``start <= ts <= end``; both ends included."""
    return readings.where(F.col("ts").between(ntz(start), ntz(end)))


def filter_meters(readings: DataFrame, meter_ids: DataFrame) -> DataFrame:
    """Readings of the meters in an id table (a semi-join, so ids never multiply rows)."""
    return readings.join(meter_ids.select("meter_id"), "meter_id", "left_semi")


def filter_phase(readings: DataFrame, phase: int) -> DataFrame:
    """Readings of one phase across all channels; energy rows have no phase."""
    return readings.where(F.col("phase") == F.lit(phase))
