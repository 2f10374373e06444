"""Repeated readings multiply in the widening views, also where one meter and time has very many."""

from collections import Counter
from datetime import datetime as T
from itertools import product

import pytest
from pyspark.sql import functions as F

from meterwise.operators import profile
from tests.builders import d, readings

AT = T(2024, 1, 1, 9, 30)
PHASES = {"pivot_current": "i", "pivot_voltage": "v", "pivot_angle": "ang", "pivot_thd_current": "thdi", "pivot_thd_voltage": "thdv"}
SERIES = {name: [(channel, p) for p in range(3)] for name, channel in PHASES.items()} | {
    "join_angle_reactive": [("ang", 0), ("ang", 1), ("ang", 2), ("kvarh_imp", None), ("kvarh_exp", None)],
    "join_energy_voltage": [("kwh_imp", None), ("kwh_exp", None), ("v", 0), ("v", 1), ("v", 2)],
}


@pytest.mark.parametrize("view", SERIES)
def test_combinations_of_one_time_are_dealt_to_several_tasks(spark, view):
    copies = 40 if len(SERIES[view]) == 3 else 10
    data = readings(spark, [(1, AT, c, p, n) for c, p in SERIES[view] for n in range(copies)])
    rows = getattr(profile, view)(data)
    tasks = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == copies ** len(SERIES[view])
    assert max(tasks) < sum(tasks) / 2


@pytest.mark.parametrize("view", SERIES)
@pytest.mark.parametrize("block", [40, 10_000])
def test_combinations_are_the_same_in_blocks_of_any_size(spark, monkeypatch, view, block):
    monkeypatch.setattr(profile, "BLOCK", block)
    series = SERIES[view]
    sent = [[1, 1, None], [2, 3], [None, 4, 4, 5], [6, 7], [8]][: len(series)]
    rows = [(1, AT, c, p, v) for (c, p), values in zip(series, sent) for v in values]
    rows += [(2, AT, *series[0], 9), (3, AT, *series[1], 9)]  # only the first, and all but the first
    found = Counter(tuple(r)[1:] for r in getattr(profile, view)(readings(spark, rows)).collect())
    expected = Counter((1, *map(d, values)) for values in product(*sent))
    assert found == expected + Counter([(2, d(9), *[None] * (len(series) - 1))])
