"""Which quarter-hour ticks a stream runs, with and without an end, and what they read."""

from datetime import datetime, timedelta

from meterwise.session import new_run_folder
from meterwise.settings import SAMPLE_RUN
from meterwise.streaming.sync_stream import StreamSync
from tests.builders import full_slot, readings, table


def ticks(last, done, upto, inclusive):
    sync = object.__new__(StreamSync)
    sync.first_tick, sync.last_tick, sync.settings = datetime(2024, 1, 1), last, SAMPLE_RUN
    return [int((t - sync.first_tick) / timedelta(minutes=15)) for t in sync.ticks_after(done, upto, inclusive)]


def test_a_stream_runs_on_without_a_last_tick():
    first, slot = datetime(2024, 1, 1), timedelta(minutes=15)
    assert ticks(None, None, first + 3 * slot, False) == [0, 1, 2]
    assert ticks(None, first + 90 * slot, first + 92 * slot, True) == [91, 92]
    assert ticks(first + 2 * slot, None, first + 9 * slot, True) == [0, 1, 2]
    assert ticks(first + 2 * slot, first + 2 * slot, first + 9 * slot, True) == []


def test_a_held_meter_is_reported_again_without_reading_it_again(spark, monkeypatch):
    first, slot = datetime(2024, 1, 1, 9), timedelta(minutes=15)
    checkpoints = table(spark, "checkpoints", [(1, first - slot), (2, first - slot)])
    codes = spark.createDataFrame([], "meter_id long, device_no string, customer_code string")
    sync = StreamSync(
        spark, new_run_folder(spark, "ticks"), checkpoints, codes, checkpoints, SAMPLE_RUN, first + slot, first + 2 * slot
    )
    sought, within = [], sync.landed.within
    monkeypatch.setattr(
        sync.landed, "within", lambda w: sought.append({r["meter_id"] for r in w.collect()}) or within(w)
    )
    rows = [r for meter in (1, 2) for k in (0, 1) for r in full_slot(meter, first + k * slot)]
    sync.on_batch(readings(spark, [*rows, (1, first, "v", 0, 7)]), 0)
    sync.finish()
    assert sought == [{1, 2}, {2}]
    report = {r["meter_id"]: (r["lo"], r["hi"], r["rows_written"], r["max_ts"], r["status"]) for r in sync.store.reports.read().collect()}
    assert report == {1: (first, first + slot, 0, None, "held"), 2: (first + slot, first + slot, 1, first + slot, "loaded")}
    assert {(r["meter_id"], r["ts"]) for r in sync.profile().collect()} == {(2, first), (2, first + slot)}
