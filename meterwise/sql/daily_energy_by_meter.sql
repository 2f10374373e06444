-- daily_energy_by_meter: reference result in DuckDB SQL over views named after the tables.
WITH d AS (SELECT meter_id, ts, channel, phase, value, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts, channel, phase
                               ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
  FROM readings) WHERE rn = 1)
SELECT meter_id, CAST(ts - INTERVAL 1 MINUTE AS DATE) AS day,
       sum(value) FILTER (WHERE channel = 'kwh_imp') AS kwh_imp,
       sum(value) FILTER (WHERE channel = 'kwh_exp') AS kwh_exp,
       count(value) FILTER (WHERE channel = 'kwh_imp') AS intervals
FROM d WHERE channel IN ('kwh_imp', 'kwh_exp')
GROUP BY meter_id, CAST(ts - INTERVAL 1 MINUTE AS DATE)
