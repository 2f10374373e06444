-- run_cutoff: reference result in DuckDB SQL over views named after the tables.
SELECT DISTINCT received_at AS now, (date_trunc('hour', received_at) + to_minutes(CAST(minute(received_at) // 15 * 15 AS BIGINT))) - INTERVAL 15 MINUTE AS cutoff FROM readings
