-- account_backfill: reference result in DuckDB SQL over views named after the tables.
WITH cand AS (SELECT DISTINCT meter_id FROM subscriptions WHERE meter_id IS NOT NULL AND contract_account IS NULL), code AS (
  SELECT mp.meter_id, min(c.customer_code) AS code FROM meter_points mp
  JOIN cand ON cand.meter_id = mp.meter_id
  LEFT JOIN customers c ON c.customer_id = mp.customer_id GROUP BY mp.meter_id
)
SELECT s.meter_id, CASE WHEN code.meter_id IS NOT NULL THEN code.code ELSE s.contract_account END AS contract_account
FROM subscriptions s LEFT JOIN code ON code.meter_id = s.meter_id
