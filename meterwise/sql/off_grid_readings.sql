-- off_grid_readings: reference result in DuckDB SQL over views named after the tables.
SELECT meter_id,
       count(*) FILTER (WHERE ts <> date_trunc('hour', ts) + to_minutes(CAST(minute(ts) // 15 * 15 AS BIGINT))) AS off_grid,
       count(*) AS total
FROM readings GROUP BY meter_id
HAVING count(*) FILTER (WHERE ts <> date_trunc('hour', ts) + to_minutes(CAST(minute(ts) // 15 * 15 AS BIGINT))) > 0
