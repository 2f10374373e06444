-- profile_gaps: reference result in DuckDB SQL over views named after the tables.
WITH p AS (SELECT DISTINCT meter_id, ts FROM readings WHERE channel = 'i' AND phase = 0 AND ts = date_trunc('hour', ts) + to_minutes(CAST(minute(ts) // 15 * 15 AS BIGINT))), q AS (
  SELECT meter_id, ts, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS prev FROM p
)
SELECT meter_id, prev + INTERVAL 15 MINUTE AS gap_start, ts - INTERVAL 15 MINUTE AS gap_end,
       CAST(date_diff('minute', prev, ts) / 15 - 1 AS BIGINT) AS slots
FROM q WHERE prev IS NOT NULL AND ts > prev + INTERVAL 15 MINUTE
