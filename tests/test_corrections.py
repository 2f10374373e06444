"""Corrected and late readings on hand-built meters (all ids, codes and values are made up)."""

from datetime import datetime as T, timedelta

from meterwise.operators.corrections import late_repairs, latest_rows, released_meters
from meterwise.operators.masterdata import master_codes
from meterwise.operators.sinks import ProfileTable
from meterwise.plans.sync import SyncStore, run_sync
from meterwise.settings import SyncSettings
from tests.builders import full_slot, readings, table

SLOT = T(2024, 1, 1, 10, 0)
LATER = SLOT + timedelta(hours=5)


def codes(spark):
    return master_codes(
        table(spark, "meter_points", [(1, 101, 201)]),
        table(spark, "customers", [(101, "0C001")]),
        table(spark, "devices", [(201, "00D001")]),
    )


def test_only_meters_with_all_conflicts_corrected_are_released_and_loaded(spark, tmp_path):
    data = [row for meter in range(1, 7) for row in full_slot(meter, SLOT)]
    data += [(1, SLOT, "v", 0, 7, LATER), (1, SLOT, "v", 0, 7, LATER)]  # corrected, sent twice
    data += [(2, SLOT, "v", 0, 7, LATER), (2, SLOT, "v", 0, 8, LATER)]  # two values received last
    data += [(3, SLOT + timedelta(seconds=30), "v", 0, 1, LATER)]  # another second of the minute
    data += [(4, SLOT, "v", 0, 1, LATER)]  # an exact repeat is no conflict
    data += [(5, SLOT, "v", 0, None, LATER)]  # corrected to null
    data += [(6, SLOT, "v", 0, 7, LATER), (6, SLOT, "i", 0, 7, SLOT)]  # one of two conflicts corrected
    sent = readings(spark, data)
    assert {tuple(r) for r in released_meters(sent).collect()} == {(1, 1, LATER), (5, 1, LATER)}

    store = SyncStore(spark, str(tmp_path / "store"), table(spark, "checkpoints", []))
    meters = table(spark, "subscriptions", [(m, None) for m in range(1, 7)])
    settings = SyncSettings(T(2024, 1, 1, 10, 35), default_start=T(2024, 1, 1, 9, 0))
    run_sync(store, sent, meters, codes(spark), settings)
    assert [r["meter_id"] for r in store.profile.read().collect()] == [4]
    run_sync(store, sent, meters, codes(spark), settings, accept_corrections=True)
    assert {r["meter_id"]: r["v_a"] for r in store.profile.read().collect()} == {1: 7, 4: 1, 5: None}
    assert {r["meter_id"] for r in store.checkpoints().collect()} == {1, 4, 5}


def test_late_readings_change_and_add_rows_once(spark, tmp_path):
    second, third = SLOT + timedelta(minutes=15), SLOT + timedelta(minutes=30)
    in_time = full_slot(1, SLOT) + full_slot(1, second, skip={("i", 0)}) + full_slot(1, third)
    late = [(1, SLOT, "v", 0, 9, LATER), (1, second, "i", 0, 2, LATER), (1, third, "v", 0, 1, LATER)]
    profile = ProfileTable(spark, str(tmp_path / "profile"))
    profile.rebuild(latest_rows(readings(spark, in_time), codes(spark)))
    sent = readings(spark, in_time + late)

    found = late_repairs(sent, profile.read(), codes(spark))
    found.write.parquet(str(tmp_path / "found"))
    found = spark.read.parquet(str(tmp_path / "found"))
    rows = {r["ts"]: r for r in found.collect()}
    assert set(rows) == {SLOT, second}
    assert (rows[SLOT]["added"], rows[SLOT]["changed"]) == (False, ["v_a"])
    assert rows[second]["added"] and len(rows[second]["changed"]) == 14

    profile.revise(found)
    stored = {r["ts"]: (r["i_a"], r["v_a"]) for r in profile.read().collect()}
    assert profile.read().count() == 3
    assert stored == {SLOT: (1, 9), second: (2, 1), third: (1, 1)}
    assert late_repairs(sent, profile.read(), codes(spark)).isEmpty()


def test_readings_that_just_missed_a_run_on_the_quarter_hour_are_repaired(spark, tmp_path):
    run = SyncSettings(SLOT + timedelta(minutes=15), default_start=SLOT - timedelta(minutes=15))
    missed = [(1, SLOT, "v", 0, 9, SLOT + timedelta(minutes=17))]
    in_time = full_slot(1, SLOT, skip={("v", 0)})
    store = SyncStore(spark, str(tmp_path / "store"), table(spark, "checkpoints", []))
    run_sync(store, readings(spark, in_time), table(spark, "subscriptions", [(1, None)]), codes(spark), run)
    found = late_repairs(readings(spark, in_time + missed), store.profile.read(), codes(spark)).collect()
    assert [(r["ts"], r["v_a"], r["added"]) for r in found] == [(SLOT, 9, False)]
