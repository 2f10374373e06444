"""The interval sync driven by readings arriving as a stream.

Each micro-batch is first landed, exactly once (see ``landing``). The sync then
runs for every quarter-hour tick whose readings have all arrived: readings
stream in arrival order, so once a reading received after a tick has landed,
nothing more can arrive for it. A tick's run sees only readings received at
or before it, uses that tick's cut-off and resumes from the checkpoints the
previous tick saved. Progress (the last tick run) is saved after every tick,
so a restart resumes where the stream stopped without duplicates or loss.
A run opens only the batches that have readings in the meters' windows, and
reads no meter again that it knows to be held.
Rows once written are never revised: readings arriving after their slot was
loaded are not loaded.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise.functions import ntz
from meterwise.operators.sinks import SnapshotTable
from meterwise.operators.windows import plan_windows
from meterwise.plans.sync import SyncStore, run_sync
from meterwise.settings import SyncSettings
from meterwise.streaming.landing import LandedReadings


class StreamSync:
    """Quarter-hourly sync runs over a landed stream of readings."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        meters: DataFrame,
        codes: DataFrame,
        initial_checkpoints: DataFrame,
        settings: SyncSettings,
        first_tick: datetime,
        last_tick: datetime | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = SyncStore(spark, f"{self.root}/sync", initial_checkpoints)
        self.progress = SnapshotTable(spark, f"{self.root}/progress")
        self.meters = meters
        self.codes = codes
        self.settings = settings
        self.first_tick = first_tick
        self.last_tick = last_tick
        self.landed = LandedReadings(spark, f"{self.root}/landed")
        self._done: datetime | None = None
        self._done_known = False

    def last_done(self) -> datetime | None:
        """The last tick run, read from the progress table once per process."""
        if not self._done_known:
            latest = self.progress.read()
            self._done = None if latest is None else latest.first()["tick"]
            self._done_known = True
        return self._done

    def ticks_after(self, done: datetime | None, upto: datetime, inclusive: bool) -> list[datetime]:
        """Ticks after ``done`` that are due by ``upto``; a last tick, if set, ends them."""
        tick = self.first_tick if done is None else done + self.settings.slot
        found = []
        while (tick <= upto if inclusive else tick < upto) and (self.last_tick is None or tick <= self.last_tick):
            found.append(tick)
            tick += self.settings.slot
        return found

    def _held(self, windows: DataFrame) -> DataFrame:
        """The windows of meters that stay held, whatever has arrived for them since.

        Landed readings never change, so a window that still starts where it did when the
        last run held its meter has the same conflict in it.
        """
        last = self.store.reports.read()
        if last is None:
            return windows.where(F.lit(False))
        held = last.where("status = 'held'").select("meter_id", "lo")
        return windows.join(held, ["meter_id", "lo"], "left_semi")

    def run_tick(self, tick: datetime) -> None:
        settings = self.settings.at(tick)
        windows = plan_windows(self.meters, self.store.checkpoints(), settings)
        held = self.store.stage(self._held(windows), "held")
        due = self.store.stage(windows.join(held, "meter_id", "left_anti"), "due")
        visible = self.landed.within(due).where(F.col("received_at") <= ntz(tick))
        run_sync(self.store, visible, due, self.codes, settings, held=held)
        self.progress.write(self.spark.createDataFrame([(tick,)], "tick TIMESTAMP_NTZ"))
        self._done, self._done_known = tick, True

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch, then run every tick it completes."""
        # Ticks due by earlier batches have run: a batch is replayed until all of its ticks have.
        newest = self.landed.land(batch, batch_id).agg(F.max("received_at")).first()[0]
        if newest is None:
            return
        for tick in self.ticks_after(self.last_done(), newest, inclusive=False):
            self.run_tick(tick)

    def finish(self, upto: datetime | None = None) -> None:
        """Run the ticks left up to a time, by default the last tick, once the source is complete."""
        upto = upto or self.last_tick
        if upto is None:
            raise ValueError("a stream without a last tick needs a time to finish at")
        for tick in self.ticks_after(self.last_done(), upto, inclusive=True):
            self.run_tick(tick)

    def start(self, arrivals: DataFrame, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
        writer = arrivals.writeStream.foreachBatch(self.on_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
        return writer.start()

    def profile(self) -> DataFrame:
        return self.store.profile.read()


def quarter_hour_ticks(first: datetime, count: int, minutes: int = 15) -> list[datetime]:
    return [first + timedelta(minutes=minutes * k) for k in range(count)]
