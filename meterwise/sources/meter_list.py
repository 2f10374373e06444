"""The hand-picked meter id list, as a table or as a headerless text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.schemas import METER_LIST


def meter_list_scan(meter_list: DataFrame) -> DataFrame:
    """Distinct listed meter ids: a work list that bypasses the subscriptions."""
    return meter_list.select("meter_id").where(F.col("meter_id").isNotNull()).distinct()


def read_meter_list_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file of meter ids, one per line and no header."""
    ids = spark.read.schema(METER_LIST).option("header", "false").csv(path)
    return meter_list_scan(ids)
