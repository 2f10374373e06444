"""Account backfill jobs over a folder of meter tables.

Missing contract accounts on the subscription table are filled from the
customer master: every row of a candidate meter gets the master's code, even
a null one, so sibling rows end up agreeing with the master. The updated table
is written as a new snapshot; candidates the meter master does not know are
left unchanged and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.operators import masterdata
from meterwise.operators.sinks import SnapshotTable
from meterwise.session import new_run_folder
from meterwise.sources.tables import MeterTables


def meter_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter point's customer code."""
    t = MeterTables(spark, folder)
    return masterdata.meter_customer(t.meter_points, t.customers)


def meter_device(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter point's device plant number."""
    t = MeterTables(spark, folder)
    return masterdata.meter_device(t.meter_points, t.devices)


def first_match(spark: SparkSession, folder: str) -> DataFrame:
    """One customer code per backfill candidate known to the meter master."""
    t = MeterTables(spark, folder)
    return masterdata.first_match(t.subscriptions, t.meter_points, t.customers)


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the backfill: code, rows affected and status per candidate."""
    t = MeterTables(spark, folder)
    return masterdata.backfill_plan(t.subscriptions, t.meter_points, t.customers)


def _write_snapshot(spark: SparkSession, label: str, df: DataFrame) -> DataFrame:
    snapshots = SnapshotTable(spark, new_run_folder(spark, label))
    return snapshots.read(snapshots.write(df))


def account_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing accounts from the master and return the new subscriptions snapshot.

    Candidates unknown to the meter master are written next to the snapshot
    as ``unknown_meter`` rows.
    """
    t = MeterTables(spark, folder)
    root = new_run_folder(spark, "account-backfill")
    masterdata.unknown_backfill_meters(t.subscriptions, t.meter_points).write.parquet(f"{root}/unknown_meters")
    snapshots = SnapshotTable(spark, f"{root}/subscriptions")
    version = snapshots.write(masterdata.account_backfill(t.subscriptions, t.meter_points, t.customers))
    return snapshots.read(version)


def update_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscription row of a known meter set to the master's current code, as a new snapshot."""
    t = MeterTables(spark, folder)
    return _write_snapshot(spark, "update-by-key", masterdata.update_by_key(t.subscriptions, t.meter_points, t.customers))
