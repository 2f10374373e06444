from datetime import datetime

from pyspark.sql import functions as F

from meterwise.functions import (
    batch_label,
    billing_month,
    cut_to_minute,
    dayfirst_text,
    floor_to_slot,
    is_month_end,
    iso_minute_text,
    next_slot,
    parse_minute_text,
    run_cutoff,
)
from meterwise.settings import SyncSettings


def one(spark, value, type_, expr):
    df = spark.createDataFrame([(value,)], f"x {type_}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


def test_cutoff_of_a_run():
    assert SyncSettings(datetime(2024, 1, 1, 10, 44, 59)).cutoff == datetime(2024, 1, 1, 10, 15)
    assert SyncSettings(datetime(2024, 1, 1, 10, 45)).cutoff == datetime(2024, 1, 1, 10, 30)
    assert SyncSettings(datetime(2024, 1, 1, 0, 5)).cutoff == datetime(2023, 12, 31, 23, 45)


def test_cutoff_column(spark):
    assert one(spark, datetime(2024, 1, 1, 10, 44, 59), "timestamp_ntz", run_cutoff) == datetime(2024, 1, 1, 10, 15)
    assert one(spark, datetime(2024, 1, 1, 0, 5), "timestamp_ntz", run_cutoff) == datetime(2023, 12, 31, 23, 45)


def test_floor_and_next_slot(spark):
    assert one(spark, datetime(2024, 1, 1, 10, 44, 59, 999), "timestamp_ntz", floor_to_slot) == datetime(2024, 1, 1, 10, 30)
    assert one(spark, datetime(2024, 1, 1, 10, 45), "timestamp_ntz", floor_to_slot) == datetime(2024, 1, 1, 10, 45)
    assert one(spark, datetime(2023, 12, 31, 23, 52), "timestamp_ntz", next_slot) == datetime(2024, 1, 1, 0, 7)
    assert one(spark, datetime(2024, 1, 1, 10, 0, 30), "timestamp_ntz", cut_to_minute) == datetime(2024, 1, 1, 10, 0)


def test_billing_month_puts_midnight_on_the_first_into_the_month_before(spark):
    cases = {
        datetime(2024, 1, 1, 0, 0): (2023, 12),
        datetime(2024, 1, 1, 0, 0, 30): (2023, 12),
        datetime(2024, 1, 1, 0, 15): (2024, 1),
        datetime(2024, 3, 1, 0, 0): (2024, 2),
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts timestamp_ntz")
    year, month = billing_month("ts")
    got = {r["ts"]: (r["y"], r["m"]) for r in df.select("ts", year.alias("y"), month.alias("m")).collect()}
    assert got == cases


def test_month_end(spark):
    days = {datetime(2024, 2, 28): False, datetime(2024, 2, 29): True, datetime(2023, 2, 28): True}
    df = spark.createDataFrame([(k,) for k in days], "ts timestamp_ntz")
    got = {r["ts"]: r["e"] for r in df.select("ts", is_month_end("ts").alias("e")).collect()}
    assert got == days


def test_minute_texts_drop_seconds_without_rounding(spark):
    ts = datetime(2023, 6, 1, 9, 4, 59)
    assert one(spark, ts, "timestamp_ntz", iso_minute_text) == "2023-06-01 09:04"
    assert one(spark, ts, "timestamp_ntz", dayfirst_text) == "01/06/2023 09:04"
    assert one(spark, ts, "timestamp_ntz", batch_label) == "202306010904"


def test_parse_minute_text(spark):
    assert one(spark, "2023-06-01 10:45", "string", parse_minute_text) == datetime(2023, 6, 1, 10, 45)
    assert one(spark, "2023-06-01 10.45", "string", parse_minute_text) == datetime(2023, 6, 1, 10, 45)
    assert one(spark, "01/06/2023 10:45", "string", parse_minute_text) is None
    assert one(spark, "2023-13-01 10:45", "string", parse_minute_text) is None
