-- read_rate_daily: reference result in DuckDB SQL over views named after the tables.
WITH s AS (SELECT DISTINCT meter_id FROM subscriptions WHERE meter_id IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-05-29', DATE '2023-06-03', INTERVAL 1 DAY) t(d)),
r AS (
  SELECT CAST(ts - INTERVAL 1 MINUTE AS DATE) AS day, count(DISTINCT meter_id) AS meters_read
  FROM readings WHERE channel = 'i' AND phase = 0 AND meter_id IN (SELECT meter_id FROM s)
  GROUP BY 1
)
SELECT days.day, COALESCE(r.meters_read, 0) AS meters_read, (SELECT count(*) FROM s) AS meters_subscribed,
       COALESCE(r.meters_read, 0) / (SELECT count(*) FROM s) AS read_rate
FROM days LEFT JOIN r ON r.day = days.day
