-- daily_peak_interval: reference result in DuckDB SQL over views named after the tables.
WITH d AS (SELECT meter_id, ts, channel, phase, value, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts, channel, phase
                               ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
  FROM readings) WHERE rn = 1), k AS (
  SELECT meter_id, CAST(ts - INTERVAL 1 MINUTE AS DATE) AS day, value, ts,
         row_number() OVER (PARTITION BY meter_id, CAST(ts - INTERVAL 1 MINUTE AS DATE) ORDER BY value DESC, ts) AS rn
  FROM d WHERE channel = 'kwh_imp' AND value IS NOT NULL
)
SELECT meter_id, day, value AS peak, ts AS peak_ts FROM k WHERE rn = 1
