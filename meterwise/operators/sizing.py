"""Join sides of known size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterwise.session import new_run_folder


def sized(df: DataFrame) -> DataFrame:
    """Write a lookup once and read it back, so that its size in bytes is known.

    Spark then broadcasts it if it is below the session's threshold and shuffles
    otherwise; an estimate through several joins would be far too high.
    """
    path = new_run_folder(df.sparkSession, "lookup")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
