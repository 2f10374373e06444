"""Validated loading of readings (rows are made up, some deliberately invalid)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterwise.sources.readings import load_readings
from meterwise.sources.tables import SchemaMismatch
from tests.builders import readings


def test_invalid_rows_are_quarantined_with_a_reason(spark, tmp_path):
    at = datetime(2024, 1, 1, 9, 30)
    rows = [
        (1, at, "kwh_imp", None, 1),
        (1, at, "pf", 3, 1),
        (1, at, "i", 2, 1),
        (1, at, "KWH_IMP", None, 1),
        (1, at, "kwh_imp ", None, 1),
        (1, at, "kwh_imp", 0, 1),
        (1, at, "i", None, 1),
        (1, at, "i", 3, 1),
        (1, at, "pf", 4, 1),
        (None, at, "i", 0, 1),
    ]
    src = str(tmp_path / "readings.parquet")
    readings(spark, rows).write.parquet(src)
    quarantine = str(tmp_path / "quarantine")
    valid = load_readings(spark, src, quarantine)
    assert sorted((r["channel"], r["phase"]) for r in valid.collect()) == [("i", 2), ("kwh_imp", None), ("pf", 3)]
    reasons = sorted(r["reason"] for r in spark.read.parquet(quarantine).collect())
    assert reasons == sorted(
        [
            "unknown channel",
            "unknown channel",
            "phase on energy channel",
            "missing phase",
            "phase out of range",
            "phase out of range",
            "null meter_id",
        ]
    )


def test_schema_mismatch_fails_before_reading(spark, tmp_path):
    src = str(tmp_path / "readings.parquet")
    bad = readings(spark, [(1, datetime(2024, 1, 1), "i", 0, 1)]).withColumn("value", F.col("value").cast("double"))
    bad.write.parquet(src)
    with pytest.raises(SchemaMismatch):
        load_readings(spark, src)
