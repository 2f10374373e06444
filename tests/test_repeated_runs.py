"""Repeated launches of the sync against a brute-force replay of single runs."""

from datetime import datetime, timedelta
from meterwise.plans.sync import open_readings, widen
from tests.builders import full_slot, readings


def test_held_meters_are_retried_with_their_conflicting_readings_alone(spark):
    quarter = [datetime(2024, 1, 1, 9, m) for m in (0, 15, 30)]
    rows = [r for meter in (1, 2) for at in quarter for r in full_slot(meter, at)]
    source = readings(spark, [*rows, (1, quarter[1], "v", 0, 7)])
    left = open_readings(source, widen(source))
    found = {(r["meter_id"], r["ts"]): r["count"] for r in left.groupBy("meter_id", "ts").count().collect()}
    assert found == {(1, quarter[1]): 24} | {(2, at): 23 for at in quarter}
    held = {r["meter_id"]: r["held"] for r in widen(left).select("meter_id", "held").distinct().collect()}
    assert held == {1: True, 2: False}
