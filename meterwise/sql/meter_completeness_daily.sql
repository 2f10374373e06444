-- meter_completeness_daily: reference result in DuckDB SQL over views named after the tables.
WITH p AS (SELECT DISTINCT meter_id, ts FROM readings WHERE channel = 'i' AND phase = 0 AND ts = date_trunc('hour', ts) + to_minutes(CAST(minute(ts) // 15 * 15 AS BIGINT)))
SELECT meter_id, CAST(ts - INTERVAL 1 MINUTE AS DATE) AS day, count(*) AS slots, count(*) / 96.0 AS completeness
FROM p GROUP BY meter_id, CAST(ts - INTERVAL 1 MINUTE AS DATE)
