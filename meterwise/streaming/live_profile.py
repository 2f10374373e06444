"""The profile table kept current from arriving readings, for as long as they come.

Every micro-batch is landed once. It may complete rows, add rows to times long
gone, or correct readings that were loaded before, so all minutes that it touches
are built again from everything that arrived for them, and stored as a revision
of the profile. The clock is the newest arrival so far: it decides up to which
interval rows are written, and intervals beyond it wait for a later batch. The
stored rows depend only on what has arrived, not on how it was cut into batches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise.functions import cut_to_minute, ntz
from meterwise.operators.corrections import latest_rows
from meterwise.operators.profile import profile_series
from meterwise.operators.sinks import ProfileTable, SnapshotTable, upsert_checkpoints, written_once
from meterwise.operators.sizing import sized
from meterwise.operators.windows import plan_windows, windowed_extract
from meterwise.settings import SyncSettings
from meterwise.streaming.landing import LandedReadings

#: Revisions after which they are merged into the profile.
COMPACTED = 48


def _inside(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """The readings inside the windows that the profile has a measure for."""
    return windowed_extract(readings.where(profile_series()), windows)


def _minutes(readings: DataFrame) -> DataFrame:
    """The meters and minutes that have readings."""
    return readings.select("meter_id", cut_to_minute("ts").alias("minute"))


class LiveProfile:
    """A profile table under ``root`` that follows a stream of readings in order of arrival.

    Rows are those of the interval sync for the meters' windows, which start after the
    given ``checkpoints`` and end at the clock's cut-off. No meter is held: where a
    series has several readings in a minute, the last received counts. All state is in
    ``root``, so a new process goes on where the last one stopped, whatever it was doing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        meters: DataFrame,
        codes: DataFrame,
        checkpoints: DataFrame,
        settings: SyncSettings,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings
        self.meters, self.codes, self.initial_checkpoints = meters, codes, checkpoints
        self.landed = LandedReadings(spark, f"{self.root}/landed")
        self.profile = ProfileTable(spark, f"{self.root}/profile")
        self.snapshots = SnapshotTable(spark, f"{self.root}/checkpoints")
        self.clocks = SnapshotTable(spark, f"{self.root}/clock")

    def checkpoints(self) -> DataFrame:
        """The newest interval written per meter, on top of the given checkpoints."""
        latest = self.snapshots.read()
        return self.initial_checkpoints if latest is None else latest

    def _clock(self, batch_id: int) -> datetime | None:
        """The clock after the batch before this one."""
        latest = self.clocks.read()
        if latest is None:
            return None
        last = latest.first()
        return last["clock"] if last["batch_id"] < batch_id else last["before"]

    def _earlier(self, minutes: DataFrame, windows: DataFrame, batch_id: int) -> DataFrame:
        """What arrived before a batch for the given minutes, inside the windows.

        Most readings are of other meters or times: the span of each meter's minutes
        rules them out before minutes are compared.
        """
        spans = minutes.groupBy("meter_id").agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
        end = F.col("last") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1))
        bounds = sized(
            spans.join(windows, "meter_id").select(
                "meter_id", F.greatest("first", "lo").alias("lo"), F.least(end, "hi").alias("hi")
            )
        )
        near = _inside(self.landed.within(bounds, batch_id), bounds)
        return near.withColumn("minute", cut_to_minute("ts")).join(minutes, ["meter_id", "minute"], "left_semi").drop("minute")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch and write the rows that it adds or changes."""
        arrived = self.landed.land(batch, batch_id)
        before = self._clock(batch_id)
        newest = arrived.agg(F.max("received_at")).first()[0]
        clock = max((t for t in (before, newest) if t is not None), default=None)
        if clock is None:
            return
        settings = self.settings.at(clock)
        windows = plan_windows(self.meters, self.initial_checkpoints, settings).select("meter_id", "lo", "hi")
        windows = sized(windows.where("lo <= hi"))
        new = _inside(arrived, windows)
        touched = _minutes(new)
        if before is not None and settings.cutoff > self.settings.at(before).cutoff:
            # Readings that arrived before the clock reached their interval.
            after = ntz(self.settings.at(before).cutoff) + F.expr("INTERVAL '0.000001' SECOND")
            due = windows.withColumn("lo", F.greatest("lo", after)).where("lo <= hi")
            touched = touched.union(_minutes(_inside(self.landed.within(due, batch_id), due)))
        minutes = written_once(self.spark, f"{self.root}/touched/batch_id={batch_id}", touched.distinct())
        rows = latest_rows(new.unionByName(self._earlier(minutes, windows, batch_id)), self.codes)
        written = self.profile.revise(rows, batch_id)
        self.snapshots.write(upsert_checkpoints(self.checkpoints(), written))
        if len(self.profile.revisions()) >= COMPACTED:
            self.profile.compact()
        state = [(batch_id, before, clock)]
        self.clocks.write(self.spark.createDataFrame(state, "batch_id long, before timestamp_ntz, clock timestamp_ntz"))

    def start(self, arrivals: DataFrame, *, available_now: bool = True) -> StreamingQuery:
        """Follow a stream of readings: all that there is now, or on and on every quarter hour."""
        writer = arrivals.writeStream.foreachBatch(self.on_batch).option("checkpointLocation", f"{self.root}/stream")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
        return writer.start()
