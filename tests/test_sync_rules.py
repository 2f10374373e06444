"""The sync's rules on hand-built meters (all ids and codes are made up)."""

import contextlib
import io
from datetime import datetime as T

import pytest

from meterwise.operators.masterdata import account_backfill, master_codes
from meterwise.operators.windows import plan_windows
from meterwise.plans.sync import SyncStore, run_sync, sync_batch
from meterwise.settings import SyncSettings
from tests.builders import full_slot, readings, table

NOW = T(2024, 1, 1, 10, 20)  # cut-off 10:00
RUN = SyncSettings(NOW, default_start=T(2024, 1, 1, 9, 0))


def master(spark, meters=(1, 2, 3)):
    points = table(spark, "meter_points", [(m, 100 + m, 200 + m) for m in meters])
    customers = table(spark, "customers", [(100 + m, f"0C{m:03d}") for m in meters])
    devices = table(spark, "devices", [(200 + m, f"00D{m:03d}") for m in meters])
    return master_codes(points, customers, devices)


def subs(spark, meters):
    return table(spark, "subscriptions", [(m, None) for m in meters])


def cps(spark, rows):
    return table(spark, "checkpoints", rows)


def rows_of(spark, data, meters=(1,), checkpoints=(), settings=RUN, codes=None):
    batch = sync_batch(
        readings(spark, data), subs(spark, meters), cps(spark, list(checkpoints)), codes or master(spark), settings
    )
    return {(r["meter_id"], r["ts"]): r for r in batch.rows.collect()}


def test_windows_one_slot_five_slots_none(spark):
    settings = SyncSettings(T(2024, 1, 1, 10, 30))  # cut-off 10:15
    w = plan_windows(subs(spark, [1, 2, 3]), cps(spark, [(1, T(2024, 1, 1, 10)), (2, T(2024, 1, 1, 9)), (3, T(2024, 1, 1, 10, 15))]), settings)
    got = {r["meter_id"]: (r["lo"], r["kind"]) for r in w.collect()}
    assert got[1] == (T(2024, 1, 1, 10, 15), "steady")
    assert got[2] == (T(2024, 1, 1, 9, 15), "catch_up")
    assert got[3] == (T(2024, 1, 1, 10, 30), "up_to_date")


def test_new_meter_starts_one_slot_after_the_default(spark):
    data = full_slot(1, T(2024, 1, 1, 9, 0)) + full_slot(1, T(2024, 1, 1, 9, 15))
    assert set(rows_of(spark, data)) == {(1, T(2024, 1, 1, 9, 15))}


def test_no_phase_a_current_no_row(spark):
    assert rows_of(spark, full_slot(1, T(2024, 1, 1, 9, 30), skip={("i", 0)})) == {}


def test_null_phase_a_current_still_anchors(spark):
    data = [r for r in full_slot(1, T(2024, 1, 1, 9, 30)) if r[2:4] != ("i", 0)] + [(1, T(2024, 1, 1, 9, 30), "i", 0, None)]
    row = rows_of(spark, data)[(1, T(2024, 1, 1, 9, 30))]
    assert row["i_a"] is None and row["i_b"] == 1


@pytest.mark.parametrize(
    "skip, nulls",
    [
        ({("v", 0)}, {"v_a", "v_b", "v_c"}),
        ({("ang", 0)}, {"ang_a", "ang_b", "ang_c", "kvarh_imp", "kvarh_exp"}),
        ({("kwh_imp", None)}, {"kwh_imp", "kwh_exp"}),
        ({("kvarh_imp", None)}, {"kvarh_imp", "kvarh_exp"}),
        ({("pf", 3)}, {"pf"}),
    ],
)
def test_missing_parent_blanks_its_subtree(spark, skip, nulls):
    row = rows_of(spark, full_slot(1, T(2024, 1, 1, 9, 30), skip=skip))[(1, T(2024, 1, 1, 9, 30))]
    measures = ["i_a", "i_b", "i_c", "v_a", "v_b", "v_c", "pf", "ang_a", "ang_b", "ang_c", "kvarh_imp", "kvarh_exp", "kwh_imp", "kwh_exp"]
    assert {m for m in measures if row[m] is None} == nulls


def test_null_angle_value_blanks_only_that_cell(spark):
    at = T(2024, 1, 1, 9, 30)
    data = [r for r in full_slot(1, at) if r[2:4] != ("ang", 0)] + [(1, at, "ang", 0, None)]
    row = rows_of(spark, data)[(1, at)]
    assert row["ang_a"] is None and row["ang_b"] == 1 and row["kvarh_imp"] == 1


def test_phases_pair_on_exact_time_channels_on_minute(spark):
    at = T(2024, 1, 1, 9, 30)
    data = [
        (1, at, "i", 0, 5),
        (1, T(2024, 1, 1, 9, 30, 30), "i", 1, 6),
        (1, T(2024, 1, 1, 9, 30, 30), "kwh_imp", None, 1500),
    ]
    row = rows_of(spark, data)[(1, at)]
    assert row["i_a"] == 5 and row["i_b"] is None and row["kwh_imp"] == 1500


def test_unknown_meter_keeps_its_row_without_codes(spark):
    row = rows_of(spark, full_slot(9, T(2024, 1, 1, 9, 30)), meters=(9,))[(9, T(2024, 1, 1, 9, 30))]
    assert row["device_no"] is None and row["contract_account"] is None


def test_conflicting_reading_holds_only_that_meter(spark):
    at = T(2024, 1, 1, 9, 30)
    data = full_slot(1, at) + full_slot(2, at) + [(1, at, "v", 1, 7)]
    assert set(rows_of(spark, data, meters=(1, 2))) == {(2, at)}


def test_exact_repeats_count_once(spark):
    at = T(2024, 1, 1, 9, 30)
    data = full_slot(1, at) + full_slot(1, at)
    assert len(rows_of(spark, data)) == 1


def test_meter_subscribed_twice_loads_once(spark):
    at = T(2024, 1, 1, 9, 30)
    assert len(rows_of(spark, full_slot(1, at), meters=(1, 1))) == 1


def _store(spark, tmp_path, checkpoints):
    return SyncStore(spark, str(tmp_path / "store"), cps(spark, checkpoints))


def test_rerun_after_failed_checkpoint_adds_nothing_and_advances(spark, tmp_path):
    data = readings(spark, full_slot(1, T(2024, 1, 1, 9, 30)) + full_slot(1, T(2024, 1, 1, 9, 45)))
    store = _store(spark, tmp_path, [(1, T(2024, 1, 1, 9, 15))])
    run_sync(store, data, subs(spark, [1]), master(spark), RUN, save_checkpoints=False)
    assert store.checkpoints().first()["last_ts"] == T(2024, 1, 1, 9, 15)
    run_sync(store, data, subs(spark, [1]), master(spark), RUN)
    assert store.profile.read().count() == 2
    assert store.checkpoints().first()["last_ts"] == T(2024, 1, 1, 9, 45)
    run_sync(store, data, subs(spark, [1]), master(spark), RUN)
    assert store.profile.read().count() == 2


def test_late_reading_is_never_loaded_and_checkpoints_never_fall(spark, tmp_path):
    store = _store(spark, tmp_path, [(1, T(2024, 1, 1, 9, 45)), (2, T(2024, 1, 1, 9, 30))])
    data = readings(spark, full_slot(1, T(2024, 1, 1, 9, 30)) + full_slot(2, T(2024, 1, 1, 9, 45)))
    run = run_sync(store, data, subs(spark, [1, 2]), master(spark), RUN)
    assert {(r["meter_id"], r["ts"]) for r in store.profile.read().collect()} == {(2, T(2024, 1, 1, 9, 45))}
    got = {r["meter_id"]: r["last_ts"] for r in store.checkpoints().collect()}
    assert got == {1: T(2024, 1, 1, 9, 45), 2: T(2024, 1, 1, 9, 45)}
    status = {r["meter_id"]: r["status"] for r in run.report.collect()}
    assert status == {1: "no_data", 2: "loaded"}


def test_report_counts_only_rows_that_the_run_wrote(spark, tmp_path):
    data = readings(spark, full_slot(1, T(2024, 1, 1, 9, 30)))
    store = _store(spark, tmp_path, [(1, T(2024, 1, 1, 9, 15))])
    first = run_sync(store, data, subs(spark, [1]), master(spark), RUN, save_checkpoints=False)
    assert [(r["rows_written"], r["status"]) for r in first.report.collect()] == [(1, "loaded")]
    run_sync(store, data, subs(spark, [1]), master(spark), RUN)
    stored = store.reports.read().collect()
    assert [(r["rows_written"], r["max_ts"], r["status"]) for r in stored] == [(0, T(2024, 1, 1, 9, 30), "loaded")]


def test_meter_without_readings_keeps_its_whole_window_open(spark, tmp_path):
    path = str(tmp_path / "readings.parquet")
    # Meter 2 was last loaded long ago and sends its backlog only after the first run.
    backlog = [(*r, T(2024, 1, 1, 12, 5)) for at in (T(2023, 12, 5), T(2023, 12, 6)) for r in full_slot(2, at)]
    store = _store(spark, tmp_path, [(1, T(2024, 1, 1, 9, 45)), (2, T(2023, 12, 1))])
    readings(spark, full_slot(1, T(2024, 1, 1, 10))).write.parquet(path)
    run_sync(store, spark.read.parquet(path), subs(spark, [1, 2]), master(spark), RUN)

    later = RUN.at(T(2024, 1, 1, 12, 20))
    planned = sync_batch(spark.read.parquet(path), subs(spark, [1, 2]), store.checkpoints(), master(spark), later)
    assert planned.stats.lo == T(2023, 12, 1, 0, 15)
    assert "GreaterThanOrEqual(ts,2023-12-01T00:15)" in _plan(planned.rows)

    readings(spark, full_slot(1, T(2024, 1, 1, 11)) + backlog).write.mode("append").parquet(path)
    run_sync(store, spark.read.parquet(path), subs(spark, [1, 2]), master(spark), later)
    loaded = {(r["meter_id"], r["ts"]) for r in store.profile.read().collect()}
    assert loaded == {(1, T(2024, 1, 1, 10)), (1, T(2024, 1, 1, 11)), (2, T(2023, 12, 5)), (2, T(2023, 12, 6))}


def test_readings_that_show_up_hours_after_they_were_received_are_all_loaded(spark, tmp_path):
    store = _store(spark, tmp_path, [(m, T(2024, 1, 1, 9)) for m in (1, 2)])
    slots = [T(2024, 1, 1, 9 + k // 4, k % 4 * 15) for k in range(1, 17)]
    sent = readings(spark, [r for m in (1, 2) for at in slots for r in full_slot(m, at)])
    # The source shows nothing for three hours, then everything at once.
    for now in (T(2024, 1, 1, 10, 20), T(2024, 1, 1, 13, 5)):
        run_sync(store, sent.where("false"), subs(spark, [1, 2]), master(spark), RUN.at(now))
    run_sync(store, sent, subs(spark, [1, 2]), master(spark), RUN.at(T(2024, 1, 1, 13, 20)))
    loaded = {(r["meter_id"], r["ts"]) for r in store.profile.read().collect()}
    assert loaded == {(m, at) for m in (1, 2) for at in slots}


def test_silent_meter_catches_up_its_whole_backlog(spark, tmp_path):
    backlog = [T(2024, 1, 1, 9, 15) + (T(2024, 1, 1, 0, 15) - T(2024, 1, 1)) * k for k in range(4)]
    data = readings(spark, [r for at in backlog for r in full_slot(1, at)])
    store = _store(spark, tmp_path, [(1, T(2024, 1, 1, 9))])
    run_sync(store, data, subs(spark, [1]), master(spark), RUN)
    assert store.profile.read().count() == 4


def test_two_years_of_january_are_two_partitions(spark, tmp_path):
    settings = SyncSettings(T(2025, 1, 2, 0, 20), default_start=T(2023, 12, 31))
    data = readings(spark, full_slot(1, T(2024, 1, 5)) + full_slot(1, T(2025, 1, 1, 1)))
    store = _store(spark, tmp_path, [])
    run_sync(store, data, subs(spark, [1]), master(spark), settings)
    periods = {(r["period_year"], r["period_month"]) for r in store.profile.read().collect()}
    assert periods == {(2024, 1), (2025, 1)}


def test_backfill_overwrites_every_row_of_a_candidate_even_with_null(spark):
    s = table(spark, "subscriptions", [(1, None), (1, "X"), (2, None), (2, "Y"), (3, None), (None, None)])
    points = table(spark, "meter_points", [(1, 11, None), (2, 12, None)])
    customers = table(spark, "customers", [(11, "Y1"), (12, None)])
    got = sorted(account_backfill(s, points, customers).collect(), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    assert [tuple(r) for r in got] == [(1, "Y1"), (1, "Y1"), (2, None), (2, None), (3, None), (None, None)]


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_sync_plan_has_no_python_udf_or_nested_loop(spark):
    data = readings(spark, full_slot(1, T(2024, 1, 1, 9, 30)))
    batch = sync_batch(data, subs(spark, [1]), cps(spark, []), master(spark), RUN)
    plan = _plan(batch.rows)
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_window_bounds_reach_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "readings.parquet")
    readings(spark, full_slot(1, T(2024, 1, 1, 9, 30))).write.parquet(path)
    data = spark.read.parquet(path)
    batch = sync_batch(data, subs(spark, [1]), cps(spark, [(1, T(2024, 1, 1, 9, 15))]), master(spark), RUN)
    plan = _plan(batch.rows)
    assert "GreaterThanOrEqual(ts,2024-01-01T09:30)" in plan
    assert "LessThanOrEqual(ts,2024-01-01T10:00)" in plan


def test_input_order_does_not_matter(spark):
    at = [T(2024, 1, 1, 9, 30), T(2024, 1, 1, 9, 45)]
    data = full_slot(1, at[0]) + full_slot(1, at[1], value=2) + full_slot(2, at[1])
    forward = rows_of(spark, data, meters=(1, 2))
    backward = rows_of(spark, list(reversed(data)), meters=(1, 2))
    assert {k: tuple(v) for k, v in forward.items()} == {k: tuple(v) for k, v in backward.items()}
