"""Customer and device lookups, enrichment and the account backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.operators.filters import missing_accounts
from meterwise.operators.sizing import sized


def meter_customer(meter_points: DataFrame, customers: DataFrame) -> DataFrame:
    """Each meter point's customer code, null when the customer is null or unknown."""
    return (
        meter_points.select("meter_id", "customer_id")
        .join(customers, "customer_id", "left")
        .select("meter_id", "customer_code")
    )


def meter_device(meter_points: DataFrame, devices: DataFrame) -> DataFrame:
    """Each meter point's device plant number, null when the device is null or unknown."""
    return (
        meter_points.select("meter_id", "device_id")
        .join(devices, "device_id", "left")
        .select("meter_id", "device_no")
    )


def master_codes(meter_points: DataFrame, customers: DataFrame, devices: DataFrame) -> DataFrame:
    """Per meter point: device number and customer code, as stored."""
    return (
        meter_points.join(customers, "customer_id", "left")
        .join(devices, "device_id", "left")
        .select("meter_id", "device_no", "customer_code")
    )


def enrich_profile(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``device_no`` and ``contract_account`` (the master's customer code).

    A left join on the current master data: unknown meters keep their rows
    with null codes.
    """
    side = sized(codes.select("meter_id", "device_no", F.col("customer_code").alias("contract_account")))
    return rows.join(side, "meter_id", "left")


def first_match(subscriptions: DataFrame, meter_points: DataFrame, customers: DataFrame) -> DataFrame:
    """One customer code per backfill candidate known to the meter master.

    Should several codes match one meter, the smallest wins and nulls come last.
    """
    candidates = missing_accounts(subscriptions)
    return (
        candidates.join(meter_customer(meter_points, customers), "meter_id", "inner")
        .groupBy("meter_id")
        .agg(F.min("customer_code").alias("customer_code"))
    )


def backfill_plan(subscriptions: DataFrame, meter_points: DataFrame, customers: DataFrame) -> DataFrame:
    """Dry run of the backfill: each candidate's code, rows it touches and status.

    status is ``unknown_meter`` for meters absent from the master (nothing
    changes), ``clear`` when the master code is null and ``update`` otherwise.
    """
    candidates = missing_accounts(subscriptions)
    codes = first_match(subscriptions, meter_points, customers).withColumn("known", F.lit(True))
    rows = subscriptions.where(F.col("meter_id").isNotNull()).groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("rows_affected")
    )
    return (
        candidates.join(codes, "meter_id", "left")
        .join(rows, "meter_id", "left")
        .select(
            "meter_id",
            F.col("customer_code").alias("code"),
            "rows_affected",
            F.when(F.col("known").isNull(), "unknown_meter")
            .when(F.col("customer_code").isNull(), "clear")
            .otherwise("update")
            .alias("status"),
        )
    )


def set_accounts(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite the account of every subscription row of the meters in ``updates``.

    ``updates`` has ``meter_id`` and ``code``; a null code overwrites too. Rows
    of other meters, and rows with a null meter id, are unchanged.
    """
    side = sized(updates.select("meter_id", "code").withColumn("hit", F.lit(True)))
    return subscriptions.join(side, "meter_id", "left").select(
        "meter_id",
        F.when(F.col("hit"), F.col("code")).otherwise(F.col("contract_account")).alias("contract_account"),
    )


def update_by_key(subscriptions: DataFrame, meter_points: DataFrame, customers: DataFrame) -> DataFrame:
    """Every subscription row of a meter known to the master gets its current code."""
    lookup = meter_customer(meter_points, customers).groupBy("meter_id").agg(F.min("customer_code").alias("code"))
    return set_accounts(subscriptions, lookup)


def account_backfill(subscriptions: DataFrame, meter_points: DataFrame, customers: DataFrame) -> DataFrame:
    """Fill missing accounts: all rows of each candidate meter get the master code."""
    updates = first_match(subscriptions, meter_points, customers).withColumnRenamed("customer_code", "code")
    return set_accounts(subscriptions, updates)


def unknown_backfill_meters(subscriptions: DataFrame, meter_points: DataFrame) -> DataFrame:
    """Backfill candidates that the meter master does not know, reported as ``unknown_meter``."""
    return (
        missing_accounts(subscriptions)
        .join(meter_points.select("meter_id"), "meter_id", "left_anti")
        .withColumn("status", F.lit("unknown_meter"))
    )
