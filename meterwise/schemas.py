"""Declared schemas of the input tables and of the profile table."""

from __future__ import annotations

from pyspark.sql import types as T

from meterwise.settings import MEASURES

MEASURE_TYPE = T.DecimalType(18, 4)

READINGS = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("phase", T.IntegerType()),
        T.StructField("value", MEASURE_TYPE),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

METER_POINTS = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
    ]
)

CUSTOMERS = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("customer_code", T.StringType())]
)

DEVICES = T.StructType(
    [T.StructField("device_id", T.LongType()), T.StructField("device_no", T.StringType())]
)

SUBSCRIPTIONS = T.StructType(
    [T.StructField("meter_id", T.LongType()), T.StructField("contract_account", T.StringType())]
)

CHECKPOINTS = T.StructType(
    [T.StructField("meter_id", T.LongType()), T.StructField("last_ts", T.TimestampNTZType())]
)

METER_LIST = T.StructType([T.StructField("meter_id", T.LongType())])

PROFILE = T.StructType(
    [T.StructField("meter_id", T.LongType()), T.StructField("device_no", T.StringType())]
    + [T.StructField(m, MEASURE_TYPE) for m in MEASURES]
    + [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("contract_account", T.StringType()),
        T.StructField("period_year", T.IntegerType()),
        T.StructField("period_month", T.IntegerType()),
    ]
)

TABLES = {
    "readings": READINGS,
    "meter_points": METER_POINTS,
    "customers": CUSTOMERS,
    "devices": DEVICES,
    "subscriptions": SUBSCRIPTIONS,
    "checkpoints": CHECKPOINTS,
    "meter_list": METER_LIST,
}
