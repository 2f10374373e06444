"""Small hand-built tables for rule tests. All ids and codes are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from meterwise import schemas


def d(v):
    return None if v is None else Decimal(str(v))


def readings(spark, rows):
    """rows: (meter_id, ts, channel, phase, value[, received_at])."""
    full = []
    for r in rows:
        meter, ts, channel, phase, value = r[:5]
        received = r[5] if len(r) > 5 else ts
        full.append((meter, ts, channel, phase, d(value), received))
    return spark.createDataFrame(full, schemas.READINGS)


def full_slot(meter, ts, skip=(), value=1):
    """All 23 series of a three-phase meter at one time, minus those in ``skip``."""
    series = [(c, None) for c in ("kwh_imp", "kwh_exp", "kvarh_imp", "kvarh_exp")]
    series += [("pf", p) for p in range(4)]
    series += [(c, p) for c in ("i", "v", "ang", "thdi", "thdv") for p in range(3)]
    return [(meter, ts, c, p, value) for c, p in series if (c, p) not in skip]


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


T = datetime
