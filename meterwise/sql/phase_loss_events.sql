-- phase_loss_events: reference result in DuckDB SQL over views named after the tables.
WITH d AS (SELECT meter_id, ts, channel, phase, value FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts, channel, phase
                               ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
  FROM readings) WHERE rn = 1), v AS (
  SELECT * FROM d WHERE channel = 'v' AND phase IN (0, 1, 2) AND value IS NOT NULL
), counted AS (
  SELECT meter_id, ts, max(value) AS highest FROM v GROUP BY meter_id, ts HAVING count(*) = 3
), normal AS (
  SELECT meter_id, median(CAST(value AS DOUBLE)) / 2 AS half FROM v JOIN counted USING (meter_id, ts) GROUP BY meter_id
), flagged AS (
  SELECT v.meter_id, v.phase, v.ts, v.value, v.value < half AND highest >= half AS lost,
         row_number() OVER (PARTITION BY v.meter_id, v.phase ORDER BY v.ts) AS place
  FROM v JOIN counted USING (meter_id, ts) JOIN normal ON normal.meter_id = v.meter_id
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY meter_id, phase ORDER BY ts) AS run FROM flagged WHERE lost
)
SELECT r.meter_id, r.phase, min(r.ts) AS start_ts, max(r.ts) AS end_ts, count(*) AS intervals,
       count(*) FILTER (WHERE i.value > 0) AS loaded_intervals, min(r.value) AS lowest
FROM runs r LEFT JOIN d i ON i.channel = 'i' AND i.meter_id = r.meter_id AND i.phase = r.phase AND i.ts = r.ts
GROUP BY r.meter_id, r.phase, r.run
