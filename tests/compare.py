"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["readings", "meter_points", "customers", "devices", "subscriptions", "checkpoints", "meter_list"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        # Sums of large doubles differ in their last digits by the order of addition.
        return None if math.isnan(v) else round(float(f"{v:.12g}"), 9)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    extra = got - want
    lost = want - got
    assert not extra and not lost, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(lost.values())} missing rows, e.g. {list(lost)[:3]}"
    )


def replay_sync(con, sync_sql: str, nows, visible_by_arrival: bool = False) -> str:
    """Replay one sync per launch time in DuckDB, carrying checkpoints between runs.

    A brute-force reference for repeated runs: ``sync_sql`` is the reference
    SQL of a single run at the sample cut-off; each launch rewrites its cut-off
    and checkpoint table, appends new keys and merges checkpoints. With
    ``visible_by_arrival`` a launch sees only readings received by then.
    Returns the name of the table holding all written rows.
    """
    sample_cutoff = "TIMESTAMP '2023-06-03 12:00:00'"
    assert sample_cutoff in sync_sql
    con.execute("CREATE OR REPLACE TABLE replay_cp AS SELECT meter_id, last_ts FROM checkpoints")
    first = True
    for now in nows:
        minute = now.minute - now.minute % 15
        cutoff = now.replace(minute=minute, second=0, microsecond=0) - dt.timedelta(minutes=15)
        sql = sync_sql.replace(sample_cutoff, f"TIMESTAMP '{cutoff:%Y-%m-%d %H:%M:%S}'")
        sql = sql.replace("LEFT JOIN checkpoints c", "LEFT JOIN replay_cp c")
        if visible_by_arrival:
            con.execute(
                f"CREATE OR REPLACE TEMP VIEW replay_visible AS SELECT * FROM readings "
                f"WHERE received_at <= TIMESTAMP '{now:%Y-%m-%d %H:%M:%S}'"
            )
            sql = sql.replace("FROM readings r JOIN win", "FROM replay_visible r JOIN win")
        con.execute(f"CREATE OR REPLACE TEMP TABLE replay_batch AS {sql.split(chr(10), 1)[1]}")
        if first:
            con.execute("CREATE OR REPLACE TABLE replay_out AS SELECT * FROM replay_batch WHERE false")
            first = False
        con.execute(
            "INSERT INTO replay_out SELECT * FROM replay_batch b WHERE NOT EXISTS "
            "(SELECT 1 FROM replay_out o WHERE o.meter_id = b.meter_id AND o.ts = b.ts)"
        )
        con.execute(
            """CREATE OR REPLACE TABLE replay_cp AS
            SELECT COALESCE(o.meter_id, r.meter_id) AS meter_id,
                   CASE WHEN r.new_ts IS NULL THEN o.last_ts WHEN o.last_ts IS NULL THEN r.new_ts
                        ELSE greatest(o.last_ts, r.new_ts) END AS last_ts
            FROM replay_cp o
            FULL OUTER JOIN (SELECT meter_id, max(ts) AS new_ts FROM replay_batch GROUP BY meter_id) r
              ON r.meter_id = o.meter_id"""
        )
    return "replay_out"
