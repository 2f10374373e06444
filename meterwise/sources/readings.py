"""Validated loading of raw readings, with a quarantine for bad rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.schemas import READINGS
from meterwise.settings import ENERGY_CHANNELS, PHASED_CHANNELS, POWER_FACTOR
from meterwise.sources.tables import check_schema

KNOWN_CHANNELS = ENERGY_CHANNELS + (POWER_FACTOR,) + PHASED_CHANNELS


def rejection_reason(df: DataFrame) -> Column:
    """Why a readings row is invalid, or null for a valid row.

    Keys must be present, the channel must be one of the known names exactly
    (case and spaces matter), energy channels carry no phase, the power factor
    carries phases 0 to 3 and the other channels phases 0 to 2.
    """
    channel, phase = F.col("channel"), F.col("phase")
    return (
        F.when(F.col("meter_id").isNull(), F.lit("null meter_id"))
        .when(F.col("ts").isNull(), F.lit("null ts"))
        .when(channel.isNull(), F.lit("null channel"))
        .when(~channel.isin(*KNOWN_CHANNELS), F.lit("unknown channel"))
        .when(channel.isin(*ENERGY_CHANNELS) & phase.isNotNull(), F.lit("phase on energy channel"))
        .when(~channel.isin(*ENERGY_CHANNELS) & phase.isNull(), F.lit("missing phase"))
        .when((channel == POWER_FACTOR) & ~phase.between(0, 3), F.lit("phase out of range"))
        .when(channel.isin(*PHASED_CHANNELS) & ~phase.between(0, 2), F.lit("phase out of range"))
    )


def split_valid(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into valid rows and quarantined rows with a ``reason``."""
    tagged = readings.withColumn("reason", rejection_reason(readings))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def load_readings(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Read raw readings from Parquet with the declared schema.

    Fails when the stored schema does not match. Invalid rows are written to
    ``quarantine_path`` with their reason when it is given; the valid rows are
    returned unchanged, repeats kept.
    """
    raw = spark.read.parquet(path)
    check_schema(raw.schema, READINGS, "readings")
    raw = raw.select(*READINGS.fieldNames())
    valid, quarantined = split_valid(raw)
    if quarantine_path is not None:
        quarantined.write.mode("append").parquet(quarantine_path)
    return valid
