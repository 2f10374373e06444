-- anchorless_slots: reference result in DuckDB SQL over views named after the tables.
WITH m AS (
  SELECT meter_id, date_trunc('minute', ts) AS minute, count(*) AS n,
         count(*) FILTER (WHERE channel = 'i' AND phase = 0) AS anchors
  FROM readings GROUP BY meter_id, date_trunc('minute', ts)
)
SELECT meter_id, count(*) AS minutes, sum(n) AS lost_readings FROM m WHERE anchors = 0 GROUP BY meter_id
