-- duplicate_readings: reference result in DuckDB SQL over views named after the tables.
SELECT meter_id, ts, channel, phase, count(*) AS copies,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM readings GROUP BY meter_id, ts, channel, phase HAVING count(*) > 1
