-- low_power_factor_intervals: reference result in DuckDB SQL over views named after the tables.
WITH d AS (SELECT meter_id, ts, channel, phase, value, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts, channel, phase
                               ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
  FROM readings) WHERE rn = 1)
SELECT meter_id, CAST(ts - INTERVAL 1 MINUTE AS DATE) AS day, count(*) AS intervals,
       count(*) FILTER (WHERE abs(value) < 0.85) AS low_pf_intervals, min(value) AS min_pf
FROM d WHERE channel = 'pf' AND phase = 3 AND value IS NOT NULL
GROUP BY meter_id, CAST(ts - INTERVAL 1 MINUTE AS DATE)
