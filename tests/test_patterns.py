"""Load patterns on hand-built readings."""

from datetime import datetime, timedelta
from decimal import Decimal

from meterwise.operators.patterns import consumption_anomalies, load_shape_clusters
from meterwise.schemas import READINGS


def readings(spark, values):
    """values: (meter_id, interval end, kwh)."""
    row = {"channel": "kwh_imp", "phase": None}
    rows = [
        tuple({"meter_id": m, "ts": ts, "value": Decimal(str(v)), "received_at": ts, **row}[f.name] for f in READINGS.fields)
        for m, ts, v in values
    ]
    return spark.createDataFrame(rows, READINGS)


def test_only_a_planted_spike_is_an_anomaly(spark):
    start = datetime(2024, 1, 1, 0, 15)
    values = [(1, start + timedelta(days=d, hours=h), 1 + h / 10 + d / 100) for d in range(4) for h in range(12)]
    values[20] = (1, values[20][1], 90)
    found = consumption_anomalies(readings(spark, values)).where("anomaly").collect()
    assert [r["ts"] for r in found] == [values[20][1]]


def test_a_meter_with_half_its_slots_joins_its_complete_twin(spark):
    start = datetime(2024, 1, 1, 0, 15)
    values = []
    for slot in range(96):
        ts, day = start + timedelta(minutes=15 * slot), 32 <= slot < 64
        values += [(m, ts, 9 if day else 1) for m in (1, 2)] + [(m, ts, 1 if day else 9) for m in (3, 4)]
        if slot % 2:
            values.append((5, ts, 9 if day else 1))
    found = {r["meter_id"]: r["cluster"] for r in load_shape_clusters(readings(spark, values), k=2).collect()}
    assert found[5] == found[1] == found[2] != found[3] == found[4]
