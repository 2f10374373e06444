-- first_match: reference result in DuckDB SQL over views named after the tables.
WITH cand AS (SELECT DISTINCT meter_id FROM subscriptions WHERE meter_id IS NOT NULL AND contract_account IS NULL)
SELECT mp.meter_id, min(c.customer_code) AS customer_code
FROM cand JOIN meter_points mp ON mp.meter_id = cand.meter_id
LEFT JOIN customers c ON c.customer_id = mp.customer_id
GROUP BY mp.meter_id
