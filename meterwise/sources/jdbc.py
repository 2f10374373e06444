"""Read the metering or reporting database over JDBC.

Both databases are plain JDBC sources. A query is pushed to the database as a
subquery; a large table is split into parallel range reads on a numeric column
or by explicit predicates, so no single task pulls a whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def jdbc_scan(
    spark: SparkSession,
    url: str,
    *,
    table: str | None = None,
    query: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table or a query from a JDBC database.

    Naive database timestamps are read as ``TIMESTAMP_NTZ``. Give either
    ``table`` or ``query``; ``predicates`` (one partition each) or a
    ``partition_column`` with bounds split the read into parallel tasks.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) q"
    options = dict(properties or {})
    options.setdefault("fetchsize", str(fetch_size))
    options.setdefault("preferTimestampNTZ", "true")
    reader = spark.read.options(**options)
    if predicates:
        return reader.jdbc(url, source, predicates=list(predicates))
    if partition_column is not None:
        return reader.jdbc(
            url,
            source,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
        )
    return reader.jdbc(url, source)


def jdbc_schema(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> T.StructType:
    """Only the schema of a table; no rows are fetched."""
    return jdbc_scan(spark, url, query=f"SELECT * FROM {table} WHERE 1 = 0", properties=properties).schema
