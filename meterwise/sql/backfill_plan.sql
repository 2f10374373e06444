-- backfill_plan: reference result in DuckDB SQL over views named after the tables.
WITH cand AS (SELECT DISTINCT meter_id FROM subscriptions WHERE meter_id IS NOT NULL AND contract_account IS NULL), code AS (
  SELECT mp.meter_id, min(c.customer_code) AS code FROM meter_points mp
  LEFT JOIN customers c ON c.customer_id = mp.customer_id GROUP BY mp.meter_id
), n AS (SELECT meter_id, count(*) AS rows_affected FROM subscriptions WHERE meter_id IS NOT NULL GROUP BY meter_id)
SELECT cand.meter_id, code.code, n.rows_affected,
       CASE WHEN cand.meter_id NOT IN (SELECT meter_id FROM meter_points) THEN 'unknown_meter'
            WHEN code.code IS NULL THEN 'clear' ELSE 'update' END AS status
FROM cand LEFT JOIN code ON code.meter_id = cand.meter_id LEFT JOIN n ON n.meter_id = cand.meter_id
