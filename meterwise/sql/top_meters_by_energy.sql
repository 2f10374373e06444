-- top_meters_by_energy: reference result in DuckDB SQL over views named after the tables.
WITH d AS (SELECT meter_id, ts, channel, phase, value, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts, channel, phase
                               ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
  FROM readings) WHERE rn = 1), t AS (
  SELECT meter_id, sum(value) AS total FROM d WHERE channel = 'kwh_imp' AND value IS NOT NULL GROUP BY meter_id
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, meter_id) AS INTEGER) AS rank, meter_id, total
FROM t ORDER BY total DESC, meter_id LIMIT 10
