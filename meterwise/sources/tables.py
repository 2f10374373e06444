"""Read the meter tables with their declared schemas.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. The
file schema is checked against the declared one before any data is read, so a
changed or broken source fails the job up front rather than after a partial
write.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterwise.schemas import TABLES


class SchemaMismatch(ValueError):
    """The stored schema of a table differs from its declared schema."""


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when a declared column is missing or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, validate its schema and return the declared columns.

    The stored schema is checked on every call, as a source can change between runs.
    """
    declared = TABLES[name]
    path = table_path(folder, name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class MeterTables:
    """Lazy access to the tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @cached_property
    def meter_points(self) -> DataFrame:
        return self.table("meter_points")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def devices(self) -> DataFrame:
        return self.table("devices")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @cached_property
    def checkpoints(self) -> DataFrame:
        return self.table("checkpoints")

    @cached_property
    def meter_list(self) -> DataFrame:
        return self.table("meter_list")
