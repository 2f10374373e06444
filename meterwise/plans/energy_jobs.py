"""Complete energy series, bills and forecasts over a folder of meter tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import billing, forecast
from meterwise.operators.energy_series import complete_energy, usable_energy
from meterwise.operators.masterdata import meter_customer
from meterwise.sources.tables import MeterTables

#: The day after the sample tables' last complete one.
FORECAST_DAY = datetime(2023, 6, 3)


def estimate_missing_energy(spark: SparkSession, folder: str) -> DataFrame:
    """A complete quarter-hour energy series per meter, with estimates marked."""
    return complete_energy(MeterTables(spark, folder).readings)


def tariff_billing(spark: SparkSession, folder: str, tariff: billing.Tariff = billing.Tariff()) -> DataFrame:
    """Monthly on-peak and off-peak energy and highest joint demand per contract account."""
    t = MeterTables(spark, folder)
    accounts = meter_customer(t.meter_points, t.customers).withColumnRenamed("customer_code", "contract_account")
    return billing.tariff_billing(complete_energy(t.readings), accounts, tariff)


def load_forecast(spark: SparkSession, folder: str, day: datetime = FORECAST_DAY) -> DataFrame:
    """Every meter's forecast energy for each quarter hour of a day, from readings before it."""
    readings = MeterTables(spark, folder).readings
    return forecast.forecast_day(usable_energy(readings), day)
