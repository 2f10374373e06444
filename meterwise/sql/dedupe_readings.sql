-- dedupe_readings: reference result in DuckDB SQL over views named after the tables.
SELECT meter_id, ts, channel, phase, value, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts, channel, phase
                               ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
  FROM readings) WHERE rn = 1
