-- meters_with_checkpoint: reference result in DuckDB SQL over views named after the tables.
SELECT s.meter_id, s.contract_account, c.last_ts
FROM subscriptions s LEFT JOIN (SELECT meter_id, max(last_ts) AS last_ts FROM checkpoints GROUP BY meter_id) c ON c.meter_id = s.meter_id
WHERE s.meter_id IS NOT NULL
