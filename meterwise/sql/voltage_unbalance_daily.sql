-- voltage_unbalance_daily: reference result in DuckDB SQL over views named after the tables.
WITH d AS (SELECT meter_id, ts, channel, phase, value, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts, channel, phase
                               ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
  FROM readings) WHERE rn = 1), s AS (
  SELECT meter_id, ts,
         max(CASE WHEN phase = 0 THEN CAST(value AS DOUBLE) END) AS v0,
         max(CASE WHEN phase = 1 THEN CAST(value AS DOUBLE) END) AS v1,
         max(CASE WHEN phase = 2 THEN CAST(value AS DOUBLE) END) AS v2
  FROM d WHERE channel = 'v' AND phase IN (0, 1, 2) AND value IS NOT NULL
  GROUP BY meter_id, ts
), u AS (
  SELECT meter_id, ts, 100.0 * greatest(abs(v0 - (v0 + v1 + v2) / 3), abs(v1 - (v0 + v1 + v2) / 3), abs(v2 - (v0 + v1 + v2) / 3))
         / ((v0 + v1 + v2) / 3) AS unbalance
  FROM s WHERE v0 IS NOT NULL AND v1 IS NOT NULL AND v2 IS NOT NULL AND (v0 + v1 + v2) / 3 > 0
)
SELECT meter_id, CAST(ts - INTERVAL 1 MINUTE AS DATE) AS day, count(*) AS intervals,
       round(avg(unbalance), 6) AS mean_unbalance_pct, round(max(unbalance), 6) AS max_unbalance_pct
FROM u GROUP BY meter_id, CAST(ts - INTERVAL 1 MINUTE AS DATE)
