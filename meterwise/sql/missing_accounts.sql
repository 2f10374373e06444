-- missing_accounts: reference result in DuckDB SQL over views named after the tables.
SELECT DISTINCT meter_id FROM subscriptions WHERE meter_id IS NOT NULL AND contract_account IS NULL
