"""The profile kept current from arriving readings, and the landed batches it reads. All readings are made up."""

import subprocess
import sys
from datetime import datetime, timedelta
from pathlib import Path

from meterwise.operators.sinks import ProfileTable
from meterwise.schemas import READINGS
from meterwise.session import local_session
from meterwise.settings import SyncSettings
from meterwise.streaming.landing import LandedReadings
from meterwise.streaming.live_profile import LiveProfile
from tests.builders import full_slot, readings, table
from tests.test_corrections import codes

REPO = Path(__file__).resolve().parents[1]
DAY = datetime(2024, 1, 1)
SETTINGS = SyncSettings(DAY, default_start=DAY + timedelta(hours=9))


def at(minutes, seconds=0):
    return DAY + timedelta(hours=10, minutes=minutes, seconds=seconds)


def arrivals():
    """Readings in order of arrival: on time, ahead of the clock, late, corrected, and before the window."""
    rows = [(*r, at(3)) for r in full_slot(1, at(0)) + full_slot(2, at(0), skip={("i", 0)})]
    rows += [(1, DAY, "i", 0, 5, at(4)), (1, at(30), "i", 0, 30, at(5)), (9, at(0), "i", 0, 1, at(5))]
    rows += [(*r, at(18)) for r in full_slot(1, at(15))]
    rows += [(2, at(0), "i", 0, 7, at(20)), (1, at(0), "v", 0, 8, at(31)), (1, at(0, 20), "v", 0, 9, at(31))]
    rows += [(1, at(0), "v", 0, None, at(40)), (1, at(0), "i", 2, 4, at(46)), (1, at(0), "i", 2, 3, at(46))]
    return rows + [(1, at(60), "i", 0, 60, at(61))]


def live(spark, root):
    meters = table(spark, "subscriptions", [(1, None), (2, None), (3, None)])
    return LiveProfile(spark, f"{root}/live", meters, codes(spark), table(spark, "checkpoints", []), SETTINGS)


def follow(spark, root, pieces):
    """Let pieces of the arrivals come in one after the other, and stop after each."""
    for rows in pieces:
        readings(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/arrivals")
        live(spark, root).start(spark.readStream.schema(READINGS).parquet(f"{root}/arrivals")).awaitTermination()


def follow_in_new_process(root, count):
    follow(local_session(cores="2", shuffle_partitions=2), root, [arrivals()[:count]])


def stored(spark, root):
    return {(r["meter_id"], r["ts"]): r.asDict() for r in live(spark, root).profile.read().collect()}


def test_rows_depend_on_arrivals_and_not_on_batches_or_restarts(spark, tmp_path):
    rows = arrivals()
    call = f"from tests.test_live_profile import follow_in_new_process as f; f({str(tmp_path / 'a')!r}, 50)"
    subprocess.run([sys.executable, "-c", call], cwd=REPO, check=True, capture_output=True, timeout=300)
    follow(spark, tmp_path / "a", [rows[50:-5], rows[-5:-2], rows[-2:]])
    follow(spark, tmp_path / "b", [rows])
    found = stored(spark, tmp_path / "a")
    assert found == stored(spark, tmp_path / "b")
    # The clock stands at 11:01, so 10:45 is the last interval; 11:00 waits.
    assert set(found) == {(1, at(0)), (1, at(15)), (1, at(30)), (2, at(0))}
    first = found[1, at(0)]
    assert (first["i_a"], first["v_a"], first["i_c"]) == (1, None, 4)
    assert (found[2, at(0)]["i_a"], found[2, at(0)]["kwh_imp"], found[1, at(30)]["v_a"]) == (7, 1, None)
    last = {r["meter_id"]: r["last_ts"] for r in live(spark, tmp_path / "a").checkpoints().collect()}
    assert last == {1: at(30), 2: at(0)}


def test_rows_are_written_while_the_stream_runs_and_a_repeated_batch_changes_nothing(spark, tmp_path):
    rows, run = arrivals(), live(spark, tmp_path)
    run.on_batch(readings(spark, rows[:45]), 0)
    assert set(stored(spark, tmp_path)) == set()  # 10:04 is too early for 10:00
    run.on_batch(readings(spark, rows[45:71]), 1)
    before = stored(spark, tmp_path)
    assert set(before) == {(1, at(0))}
    live(spark, tmp_path).on_batch(readings(spark, rows[45:71]), 1)
    assert stored(spark, tmp_path) == before
    run.on_batch(readings(spark, []), 2)
    run.profile.compact()
    assert stored(spark, tmp_path) == before and run.profile.changes() is None


def test_only_batches_with_readings_inside_the_windows_are_opened(spark, tmp_path):
    landed = LandedReadings(spark, str(tmp_path))
    windows = spark.createDataFrame(
        [(1, at(15), at(60)), (2, DAY, at(60)), (3, at(0), at(0))], "meter_id long, lo timestamp_ntz, hi timestamp_ntz"
    )
    assert landed.batches_within(windows) == []
    assert landed.within(windows).count() == 0
    landed.land(readings(spark, full_slot(1, at(0))), 0)
    landed.land(readings(spark, full_slot(1, at(15))), 1)
    landed.land(readings(spark, full_slot(3, at(30))), 2)
    # Meter 2 was silent: its long window opens nothing.
    assert landed.batches_within(windows) == [1]
    # A batch that shows up late is found, and landing it again changes nothing.
    landed.land(readings(spark, full_slot(2, DAY)), 3)
    landed.land(readings(spark, full_slot(3, at(0))), 3)
    assert landed.batches_within(windows) == [1, 3]
    assert landed.within(windows).count() == 2 * 23


def test_a_batch_is_compared_only_with_those_before_it(spark, tmp_path):
    run, opened = live(spark, tmp_path), []
    find = run.landed.batches_within
    run.landed.batches_within = lambda *a, **k: opened.append(find(*a, **k)) or opened[-1]
    rows = arrivals()
    run.on_batch(readings(spark, rows[:71]), 0)
    assert not any(opened)
    run.on_batch(readings(spark, rows[71:]), 1)
    assert {n for found in opened for n in found} == {0}


def test_the_index_is_merged_when_it_has_many_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("meterwise.streaming.landing.MERGED", 2)
    landed = LandedReadings(spark, str(tmp_path))
    for n in range(6):
        landed.land(readings(spark, [(n, at(0), "i", 0, 1)]), n)
    merged, loose = landed._parts()
    assert merged.count() + len(loose) == 6 == landed.index().count() and merged.count() >= 3


def test_ten_repaired_rows_write_ten_rows(spark, tmp_path):
    from meterwise.operators.corrections import latest_rows

    profile = ProfileTable(spark, str(tmp_path))
    slots = [full_slot(m, at(0)) for m in range(200)]
    profile.rebuild(latest_rows(readings(spark, sum(slots, [])), codes(spark)))
    repaired = latest_rows(readings(spark, sum((full_slot(m, at(0), value=5) for m in range(195, 205)), [])), codes(spark))
    assert profile.revise(repaired).count() == 10 == profile.changes().count()
    profile.revise(repaired.where("meter_id = 204").withColumn("i_a", repaired["i_b"] + 1))
    rows = {r["meter_id"]: r["i_a"] for r in profile.read().collect()}
    assert len(rows) == 205 and (rows[0], rows[199], rows[203], rows[204]) == (1, 5, 5, 6)
    # Appends don't repeat a revised row.
    assert profile.append(repaired, at(0), at(0)).count() == 0
