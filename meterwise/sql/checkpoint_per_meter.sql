-- checkpoint_per_meter: reference result in DuckDB SQL over views named after the tables.
WITH wl AS (
  SELECT DISTINCT meter_id FROM subscriptions WHERE meter_id IS NOT NULL
), win AS (
  SELECT wl.meter_id,
         COALESCE(MAX(c.last_ts), TIMESTAMP '2023-05-18 00:00:00') + INTERVAL 15 MINUTE AS lo,
         TIMESTAMP '2023-06-03 12:00:00' AS hi,
         MAX(c.last_ts) AS last_ts
  FROM wl LEFT JOIN checkpoints c ON c.meter_id = wl.meter_id
  GROUP BY wl.meter_id
), w AS (
  SELECT r.* FROM readings r JOIN win ON r.meter_id = win.meter_id
  WHERE r.ts BETWEEN win.lo AND win.hi
)
SELECT meter_id, last_ts FROM win
