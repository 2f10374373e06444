-- account_conflicts: reference result in DuckDB SQL over views named after the tables.
WITH a AS (
  SELECT meter_id, list_sort(list(DISTINCT contract_account)) AS accounts FROM subscriptions
  WHERE meter_id IS NOT NULL AND contract_account IS NOT NULL GROUP BY meter_id
  HAVING count(DISTINCT contract_account) >= 2
)
SELECT a.meter_id, a.accounts, (SELECT min(c.customer_code) FROM meter_points mp JOIN customers c ON c.customer_id = mp.customer_id WHERE mp.meter_id = a.meter_id) AS master_code
FROM a
