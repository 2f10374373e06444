"""Interval meter analytics on Spark.

The package loads 15-minute electricity meter readings incrementally per meter,
widens them to one row per meter and interval, enriches them with master data,
writes them to month-partitioned tables and keeps per-meter checkpoints. It also
repairs missing contract accounts and reports on reading quality and energy.

Every operator is a function from DataFrames to a DataFrame; reading and writing
happen at the edges (``meterwise.sources`` and ``meterwise.operators.sinks``),
and ``meterwise.plans`` holds the end-to-end jobs.
"""

from meterwise.settings import SyncSettings

__all__ = ["SyncSettings"]
