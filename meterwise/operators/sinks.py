"""Writers: the month-partitioned profile table, versioned snapshots and CSV export.

Parquet has no row-level update, so tables that change in place (checkpoints,
subscriptions) are written as numbered snapshot folders; a reader takes the
newest one whose write committed (it has a ``_SUCCESS`` marker). The profile
table only grows: a batch is appended after an anti-join on ``(meter_id, ts)``
against the periods it touches, so appending the same batch twice, or
rerunning after a crash between append and checkpoint, adds nothing.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions import billing_month, decimal_text, iso_minute_text, ntz
from meterwise.schemas import PROFILE
from meterwise.settings import MEASURES, PROFILE_COLUMNS

PERIOD = ["period_year", "period_month"]


def billing_periods(lo: datetime, hi: datetime) -> list[tuple[int, int]]:
    """Every (year, month) a time in ``[lo, hi]`` can bill to."""
    shift = timedelta(minutes=1)
    start, end = lo - shift, hi - shift
    year, month = start.year, start.month
    found = []
    while (year, month) <= (end.year, end.month):
        found.append((year, month))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return found


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def committed_children(spark: SparkSession, base: str) -> list[str]:
    """Names of the sub-folders of ``base`` whose write committed (``_SUCCESS``)."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(p)
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    )


def child_folders(spark: SparkSession, base: str) -> list[str]:
    fs, p, _ = _fs(spark, base)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory())


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the snapshot folders ``base/version=N`` whose write committed."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = re.fullmatch(r"version=(\d+)", status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


class SnapshotTable:
    """A table kept as numbered, immutable snapshot folders."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def latest_version(self) -> int | None:
        versions = committed_versions(self.spark, self.base)
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or newest committed snapshot, pinned to that version."""
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.base}/version={version}")

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot and return its version.

        The number follows every existing folder, committed or left over from
        a failed write, so no folder is ever reused or deleted.
        """
        numbers = [
            int(m.group(1))
            for m in (re.fullmatch(r"version=(\d+)", name) for name in child_folders(self.spark, self.base))
            if m
        ]
        version = max(numbers, default=0) + 1
        df.write.mode("error").parquet(f"{self.base}/version={version}")
        return version


def to_profile(rows: DataFrame) -> DataFrame:
    """Add the billing period and put the columns in storage order."""
    year, month = billing_month("ts")
    with_period = rows.withColumn("period_year", year).withColumn("period_month", month)
    return with_period.select(*[F.col(f.name).cast(f.dataType) for f in PROFILE.fields])


def route_by_month(rows: DataFrame) -> DataFrame:
    """Each row's billing period: the month of its interval end (``ts`` minus a minute)."""
    year, month = billing_month("ts")
    return rows.withColumn("period_year", year).withColumn("period_month", month)


def written_once(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame | None:
    """The rows stored in ``folder``; if a write of it never committed, ``rows`` are written first.

    Every attempt has a folder of its own and readers take one that committed,
    so a repeated write changes nothing and nothing is deleted.
    """
    attempts = committed_children(spark, folder)
    if not attempts:
        if rows is None:
            return None
        attempts = [f"attempt={uuid.uuid4().hex[:12]}"]
        rows.write.mode("error").parquet(f"{folder}/{attempts[0]}")
    return spark.read.parquet(f"{folder}/{attempts[0]}")


class ProfileTable:
    """The wide profile table, partitioned by billing year and month.

    Rows live in ``version=N`` folders: appends add to the newest complete one,
    and a rebuild writes the next, which readers see once it is complete.
    Corrected rows are stored apart, as numbered revisions of a version, and
    take the place of the version's own rows when it is read. ``compact`` merges them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.base = path.rstrip("/")

    @property
    def path(self) -> str:
        """The folder of the current version; version 0 is filled by appends alone."""
        versions = committed_versions(self.spark, self.base)
        return f"{self.base}/version={versions[-1] if versions else 0}"

    def exists(self) -> bool:
        """Whether there are stored rows, also those of an append that was stopped while it committed."""
        return self._has_files() or bool(self.revisions())

    def _has_files(self) -> bool:
        return any(name.startswith(PERIOD[0]) for name in child_folders(self.spark, self.path))

    def _files(self) -> DataFrame:
        """The current version's own rows, without its revisions."""
        if not self._has_files():
            return self.spark.createDataFrame([], PROFILE)
        return self.spark.read.schema(PROFILE).parquet(self.path).select(*PROFILE_COLUMNS)

    @property
    def _revised(self) -> str:
        return f"{self.base}/revisions/{self.path.rpartition('/')[2]}"

    def revisions(self) -> list[int]:
        """Numbers of the current version's revisions, also of those that didn't commit."""
        return sorted(int(name.partition("=")[2]) for name in child_folders(self.spark, self._revised))

    def changes(self) -> DataFrame | None:
        """The newest revision of every revised row, or None without any."""
        found = []
        for number in self.revisions():
            rows = written_once(self.spark, f"{self._revised}/revision={number}")
            if rows is not None:
                found.append(rows.select(*PROFILE_COLUMNS, F.lit(number).alias("revision")))
        if not found:
            return None
        newest = F.max_by(F.struct(*PROFILE_COLUMNS), "revision").alias("row")
        return reduce(DataFrame.unionByName, found).groupBy("meter_id", "ts").agg(newest).select("row.*")

    def read(self) -> DataFrame:
        changes = self.changes()
        if changes is None:
            return self._files()
        return self._files().join(changes.select("meter_id", "ts"), ["meter_id", "ts"], "left_anti").select(
            *PROFILE_COLUMNS
        ).unionByName(changes)

    def keys_between(self, lo: datetime, hi: datetime) -> DataFrame:
        """``(meter_id, ts)`` already stored with ``lo`` minus a minute <= ts <= ``hi``.

        The periods those times bill to are listed as literals, so only their
        folders are read, and the time range prunes row groups inside them.
        """
        lower = lo.replace(second=0, microsecond=0)
        cond = F.lit(False)
        for year, month in billing_periods(lower, hi):
            cond = cond | ((F.col("period_year") == year) & (F.col("period_month") == month))
        stored = self._files()
        changes = self.changes()
        if changes is not None:
            stored = stored.unionByName(changes)
        return stored.where(cond & F.col("ts").between(ntz(lower), ntz(hi))).select("meter_id", "ts")

    def append(self, batch: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
        """Append rows whose ``(meter_id, ts)`` is not stored yet, and return them.

        ``lo`` and ``hi`` bound the times of the batch; only stored keys in that
        range can collide with it. Existing files are untouched. The rows returned
        compare with the files listed before the append, so they stay the same after it.
        """
        fresh = batch.join(self.keys_between(lo, hi), ["meter_id", "ts"], "left_anti")
        # Few files per period; adaptive execution splits a period that is large.
        self._write(fresh.hint("rebalance", *map(F.col, PERIOD)), "append", self.path)
        return fresh

    def rebuild(self, rows: DataFrame) -> None:
        """Replace the whole table, every period, by ``rows``.

        The rows go to a new version, which readers switch to when it is complete;
        nothing is deleted. A full reload is large, so it is range-partitioned by
        period, time and meter: tasks stay balanced and each writes few files.
        """
        numbers = [int(n.partition("=")[2]) for n in child_folders(self.spark, self.base) if re.fullmatch(r"version=\d+", n)]
        path = f"{self.base}/version={max(numbers, default=0) + 1}"
        self._write(rows.repartitionByRange(*PERIOD, "ts", "meter_id"), "error", path)

    def revise(self, rows: DataFrame, revision: int | None = None) -> DataFrame:
        """Put ``rows`` in the place of those with the same ``(meter_id, ts)``, add the others, and return them.

        Only the given rows are written, all in one step. They count as the given
        revision, by default the next; the highest one of a row is valid. Writing a revision
        again changes nothing.
        """
        if revision is None:
            revision = max(self.revisions(), default=-1) + 1
        rows = rows.select(*PROFILE_COLUMNS).hint("rebalance").sortWithinPartitions("ts", "meter_id")
        return written_once(self.spark, f"{self._revised}/revision={revision}", rows)

    def compact(self) -> None:
        """Merge the revisions into a new version, so that reading the table needs no merging."""
        if self.revisions():
            self.rebuild(self.read())

    def _write(self, rows: DataFrame, mode: str, path: str) -> None:
        # Files sorted by time within their period, so later range reads skip row groups.
        rows.sortWithinPartitions(*PERIOD, "ts", "meter_id").write.mode(mode).partitionBy(*PERIOD).parquet(path)


def latest_per_meter(rows: DataFrame) -> DataFrame:
    """The latest interval per meter among written rows."""
    return rows.groupBy("meter_id").agg(F.max("ts").alias("last_ts"))


def upsert_checkpoints(checkpoints: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge a run's written rows into the checkpoints; a checkpoint never moves back.

    Existing meters get the greater of old and newest written time (a null
    old value counts as lowest), new meters are inserted, others kept as they are.
    """
    old = checkpoints.groupBy("meter_id").agg(F.max("last_ts").alias("old_ts"))
    new = latest_per_meter(rows).withColumnRenamed("last_ts", "new_ts")
    return old.join(new, "meter_id", "full").select(
        "meter_id",
        F.when(F.col("new_ts").isNull(), F.col("old_ts"))
        .when(F.col("old_ts").isNull(), F.col("new_ts"))
        .otherwise(F.greatest("old_ts", "new_ts"))
        .alias("last_ts"),
    )


def profile_as_text(rows: DataFrame) -> DataFrame:
    """Profile rows with every column as text, as exported to CSV."""
    cols = []
    for name in PROFILE_COLUMNS:
        if name in MEASURES:
            cols.append(decimal_text(name).alias(name))
        elif name == "ts":
            cols.append(iso_minute_text("ts").alias("ts"))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return rows.select(*cols)


# Codes keep their spaces: Spark's CSV writer trims fields unless told not to.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(rows: DataFrame, folder: str) -> None:
    """Write profile rows as headed CSV files; nulls become empty fields."""
    profile_as_text(rows).write.mode("error").options(**CSV_OPTIONS).csv(folder)


def read_exported_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export back with every column as text."""
    schema = ", ".join(f"{c} STRING" for c in PROFILE_COLUMNS)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(folder)
