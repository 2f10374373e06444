"""Complete energy series, bills and forecasts, on small made-up tables and against a plain rule."""

from datetime import date, datetime, time, timedelta

import pytest

from meterwise.operators.billing import Tariff, tariff_billing
from meterwise.operators.energy_series import complete_energy, usable_energy
from meterwise.operators.forecast import forecast_day
from meterwise.plans import energy_jobs
from meterwise.sources.tables import MeterTables
from tests.builders import readings
from tests.conftest import data_dir

START = datetime(2023, 5, 1)
ENERGY = "meter_id long, ts timestamp_ntz, kwh double, status string"


def at(slot, day=0):
    return START + timedelta(days=day, minutes=15 * slot)


def energy(spark, rows):
    return readings(spark, [(m, ts, "kwh_imp", None, v, *rest) for m, ts, v, *rest in rows])


def series(df, meter=1):
    rows = sorted(df.where(f"meter_id = {meter}").collect(), key=lambda r: r["ts"])
    return [(r["ts"], r["kwh"], r["status"]) for r in rows]


def test_eight_missing_slots_are_bridged_and_nine_are_typical(spark):
    rows = [(1, at(0), 1), (1, at(9), 10), (1, at(19), 30), (1, at(10, 1), 7), (1, at(12, 1), 9)]
    rows += [(1, at(10, 2), 9)]
    found = series(complete_energy(energy(spark, rows)))
    assert [r[0] for r in found] == [at(i) for i in range(2 * 96 + 11)]
    assert found[:10] == [(at(i), 1.0 + i, "actual" if i in (0, 9) else "interpolated") for i in range(10)]
    # Nine slots: only the times of day at which the meter was ever read have a typical value.
    assert [r[1:] for r in found[10:14]] == [(8.0, "typical"), (None, "missing"), (9.0, "typical"), (None, "missing")]
    assert found[19][1:] == (30.0, "actual")


def test_a_rejected_latest_version_is_not_replaced_by_an_earlier_one(spark):
    late = at(50)
    rows = [(1, at(0), 2), (1, at(1), 5), (1, at(1), None, late), (1, at(2), 5), (1, at(2), 2_000_000, late)]
    rows += [(1, at(3), 5), (1, at(3), -1, late), (1, at(4), 4), (1, at(4), 6, late), (1, at(5) + timedelta(seconds=15), 3)]
    rows += [(2, at(0), -5), (3, at(7), 0), (3, at(7), 0)]
    found = complete_energy(energy(spark, rows))
    assert [r[1:] for r in series(found)] == [(2, "actual"), (3, "interpolated"), (4, "interpolated"), (5, "interpolated"), (6, "actual")]
    assert series(found, 2) == [] and series(found, 3) == [(at(7), 0.0, "actual")]


def bills(spark, rows, accounts, tariff=Tariff()):
    table = spark.createDataFrame(accounts, "meter_id long, contract_account string")
    found = tariff_billing(spark.createDataFrame(rows, ENERGY), table, tariff).collect()
    return {(r["contract_account"], r["period_year"], r["period_month"]): r.asDict() for r in found}


def test_demand_is_joint_and_meters_peak_at_different_times(spark):
    noon = datetime(2023, 5, 3, 12)  # a Wednesday
    rows = [(1, noon, 10.0, "actual"), (2, noon, 1.0, "typical"), (1, noon + timedelta(hours=1), 2.0, "actual")]
    rows += [(2, noon + timedelta(hours=1), 8.0, "actual"), (3, noon, 99.0, "actual"), (4, noon, 5.0, "actual"), (1, noon, None, "missing")]
    found = bills(spark, rows, [(1, "A"), (2, "A"), (2, "A"), (3, None), (4, " A")])
    bill = found["A", 2023, 5]
    assert (bill["max_demand"], bill["max_demand_ts"], bill["meters"]) == (11.0, noon, 2)
    assert (bill["on_peak_kwh"], bill["off_peak_kwh"], bill["estimated_kwh"]) == (21.0, 0.0, 1.0)
    assert set(found) == {("A", 2023, 5), (" A", 2023, 5)}


@pytest.mark.parametrize(("ts", "peak"), [
    (datetime(2023, 5, 5, 9, 0), False), (datetime(2023, 5, 5, 9, 15), True), (datetime(2023, 5, 5, 22, 0), True),
    (datetime(2023, 5, 5, 22, 15), False), (datetime(2023, 5, 6, 12, 0), False), (datetime(2023, 5, 8, 0, 0), False),
])
def test_tariff_periods(spark, ts, peak):
    bill = bills(spark, [(1, ts, 3.0, "actual")], [(1, "A")])["A", 2023, 5]
    assert (bill["on_peak_kwh"], bill["off_peak_kwh"]) == ((3.0, 0.0) if peak else (0.0, 3.0))


def test_midnight_closes_the_month_and_tariffs_can_differ(spark):
    rows = [(1, datetime(2023, 6, 1), 3.0, "actual"), (1, datetime(2023, 6, 1, 7), 2.0, "actual"), (1, datetime(2023, 6, 2, 7), 1.0, "actual")]
    found = bills(spark, rows, [(1, "A")], Tariff(start=time(6), end=time(8), holidays=(date(2023, 6, 2),)))
    assert found["A", 2023, 5]["off_peak_kwh"] == 3.0
    assert (found["A", 2023, 6]["on_peak_kwh"], found["A", 2023, 6]["off_peak_kwh"]) == (2.0, 1.0)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_value(spark, size):
    day = energy_jobs.FORECAST_DAY
    usable = usable_energy(MeterTables(spark, data_dir(size)).readings).toPandas()
    forecast = energy_jobs.load_forecast(spark, data_dir(size)).toPandas()
    past, later = usable[usable.ts <= day], usable[(usable.ts > day) & (usable.ts <= day + timedelta(days=1))]
    assert forecast.kwh.ge(0).all() and not forecast.duplicated(["meter_id", "ts"]).any()
    assert len(forecast) == 96 * past.meter_id.nunique()
    assert {forecast.ts.min(), forecast.ts.max()} == {day + timedelta(minutes=15), day + timedelta(days=1)}
    last = past.sort_values("ts").assign(tod=past.ts.dt.time).groupby(["meter_id", "tod"], as_index=False).last()
    both = later.assign(tod=later.ts.dt.time).merge(last, on=["meter_id", "tod"], suffixes=("", "_last"))
    both = both.merge(forecast, on=["meter_id", "ts"], suffixes=("", "_forecast"), how="left")
    error = (both.kwh - both.kwh_forecast).abs().sum()
    assert len(both) > 100 and error < 0.9 * (both.kwh - both.kwh_last).abs().sum()


def test_forecast_looks_at_nothing_after_midnight(spark):
    history = [(m, at(s, d), float(m * (s % 96 + 1))) for m in (1, 2) for d in range(3) for s in range(1, 97, m)]
    later = [(1, at(5, 3), 1e5), (3, at(5, 3), 1.0)]
    day = START + timedelta(days=3)
    kind = "meter_id long, ts timestamp_ntz, kwh double"
    with_later = forecast_day(spark.createDataFrame(history + later, kind), day).collect()
    assert sorted(with_later) == sorted(forecast_day(spark.createDataFrame(history, kind), day).collect())
    assert len(with_later) == 2 * 96
    one = forecast_day(spark.createDataFrame([(1, at(0), 0.0)], kind), day).collect()
    assert [r["kwh"] for r in one] == [0.0] * 96
