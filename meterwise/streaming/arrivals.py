"""Running counts of arriving readings per meter and outcome.

Readings stream in; each is classified against the fixed planned windows
(late, due or deferred) by a stream-static join, and counted per meter and
outcome. The counts live in the streaming state store under the query's
checkpoint folder, so stopping and restarting the query neither loses nor
double-counts a row. Every micro-batch writes the complete count table as a
new snapshot; readers take the newest committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise.operators.sinks import SnapshotTable
from meterwise.operators.windows import classify_arrivals


def outcome_counts(arrivals: DataFrame, windows: DataFrame) -> DataFrame:
    """Streaming aggregate: readings per meter and outcome, repeats counted each time."""
    return classify_arrivals(arrivals, windows).groupBy("meter_id", "outcome").agg(
        F.count(F.lit(1)).alias("readings")
    )


def start_outcome_counts(
    arrivals: DataFrame, windows: DataFrame, out: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Start the counting query; each trigger writes the full count table as a snapshot."""
    snapshots = SnapshotTable(arrivals.sparkSession, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes the same complete table again as a newer snapshot.
        snapshots.write(batch)

    writer = outcome_counts(arrivals, windows).writeStream.outputMode("complete").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
    return writer.start()


def read_outcome_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed count table."""
    latest = SnapshotTable(spark, out).read()
    if latest is None:
        return spark.createDataFrame([], "meter_id BIGINT, outcome STRING, readings BIGINT")
    return latest.select("meter_id", "outcome", "readings")
