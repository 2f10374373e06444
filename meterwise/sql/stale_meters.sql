-- stale_meters: reference result in DuckDB SQL over views named after the tables.
WITH s AS (SELECT DISTINCT meter_id FROM subscriptions WHERE meter_id IS NOT NULL),
seen AS (SELECT meter_id, max(ts) AS last_seen FROM readings GROUP BY meter_id)
SELECT s.meter_id, seen.last_seen FROM s LEFT JOIN seen ON seen.meter_id = s.meter_id
WHERE seen.last_seen IS NULL OR seen.last_seen <= TIMESTAMP '2023-06-02 12:00:00'
