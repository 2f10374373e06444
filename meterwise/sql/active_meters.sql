-- active_meters: reference result in DuckDB SQL over views named after the tables.
SELECT meter_id, contract_account FROM subscriptions WHERE meter_id IS NOT NULL
