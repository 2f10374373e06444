"""Readings landed batch by batch, with an index of the meters and times in each batch.

The index tells which batches hold readings of a meter within a time range, so
a job that needs few readings opens few files. Meters that were silent have no
entries and so cost nothing, however long their window has been open; a batch that
shows up late is found like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.sinks import child_folders, written_once
from meterwise.schemas import READINGS

#: Batches whose index entries are merged into one table.
MERGED = 64


class LandedReadings:
    """Batches under ``root/batches`` and their index entries under ``root/entries``, all written exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _batch(self, batch_id: int, rows: DataFrame | None = None) -> DataFrame | None:
        return written_once(self.spark, f"{self.root}/batches/batch_id={batch_id}", rows)

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch and its index entries, unless they already are, and return what is stored."""
        rows = self._batch(batch_id, batch.select(*READINGS.fieldNames()))
        times = rows.groupBy("meter_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        entries = times.select(F.lit(batch_id).cast("long").alias("batch_id"), "*")
        written_once(self.spark, f"{self.root}/entries/batch_id={batch_id}", entries.coalesce(1))
        self._merge()
        return rows

    def _numbers(self, kind: str) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in child_folders(self.spark, f"{self.root}/{kind}"))

    def _parts(self) -> tuple[DataFrame | None, list[int]]:
        """The newest complete merged entries, and the batches that came after them."""
        for number in reversed(self._numbers("merged")):
            rows = written_once(self.spark, f"{self.root}/merged/batch_id={number}")
            if rows is not None:
                return rows, [n for n in self._numbers("entries") if n > number]
        return None, self._numbers("entries")

    def _merge(self) -> None:
        """Merge the index once it has many small tables."""
        _, loose = self._parts()
        if len(loose) > MERGED:
            rows = self.index().hint("rebalance").sortWithinPartitions("last_ts")
            written_once(self.spark, f"{self.root}/merged/batch_id={loose[-1]}", rows)

    def index(self) -> DataFrame:
        """``batch_id, meter_id, first_ts, last_ts``: the times at which each batch has readings of a meter."""
        merged, loose = self._parts()
        parts = [merged, *(written_once(self.spark, f"{self.root}/entries/batch_id={n}") for n in loose)]
        none = self.spark.createDataFrame([], "batch_id long, meter_id long, first_ts timestamp_ntz, last_ts timestamp_ntz")
        return reduce(DataFrame.unionByName, [p for p in parts if p is not None], none)

    def batches_within(self, windows: DataFrame, before: int | None = None) -> list[int]:
        """The batches, or those before a given one, with readings inside the windows ``meter_id, lo, hi``."""
        entries = self.index().join(windows.select("meter_id", "lo", "hi"), "meter_id")
        overlap = (F.col("first_ts") <= F.col("hi")) & (F.col("last_ts") >= F.col("lo"))
        if before is not None:
            overlap = overlap & (F.col("batch_id") < before)
        return sorted(r["batch_id"] for r in entries.where(overlap).select("batch_id").distinct().collect())

    def within(self, windows: DataFrame, before: int | None = None) -> DataFrame:
        """The readings of all batches, or those before a given one, that have some inside the windows.

        Readings outside the windows may be among them.
        """
        found = [self._batch(n) for n in self.batches_within(windows, before)]
        return reduce(DataFrame.unionByName, found, self.spark.createDataFrame([], READINGS))
