-- estimate_missing_energy: reference result in DuckDB SQL over views named after the tables.
WITH usable AS (
  SELECT meter_id, ts, value::DOUBLE AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, ts, phase ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
    FROM readings WHERE channel = 'kwh_imp')
  WHERE rn = 1 AND value BETWEEN 0 AND 1000000 AND time_bucket(INTERVAL 15 MINUTE, ts) = ts),
grid AS (
  SELECT meter_id, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM usable GROUP BY meter_id),
typical AS (SELECT meter_id, ts::TIME AS tod, avg(v) AS mean FROM usable GROUP BY ALL),
around AS (
  SELECT g.meter_id, g.ts, u.v,
         max(CASE WHEN u.v IS NOT NULL THEN g.ts END) OVER before AS t0, last_value(u.v IGNORE NULLS) OVER before AS v0,
         min(CASE WHEN u.v IS NOT NULL THEN g.ts END) OVER after AS t1, first_value(u.v IGNORE NULLS) OVER after AS v1
  FROM grid g LEFT JOIN usable u USING (meter_id, ts)
  WINDOW before AS (PARTITION BY g.meter_id ORDER BY g.ts),
         after AS (PARTITION BY g.meter_id ORDER BY g.ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT a.meter_id, a.ts,
       CASE WHEN v IS NOT NULL THEN v
            WHEN t1 - t0 <= INTERVAL 135 MINUTE THEN v0 + (v1 - v0) * epoch(a.ts - t0) / epoch(t1 - t0)
            ELSE mean END AS kwh,
       CASE WHEN v IS NOT NULL THEN 'actual'
            WHEN t1 - t0 <= INTERVAL 135 MINUTE THEN 'interpolated'
            WHEN mean IS NOT NULL THEN 'typical' ELSE 'missing' END AS status
FROM around a LEFT JOIN typical t ON t.meter_id = a.meter_id AND t.tod = a.ts::TIME
