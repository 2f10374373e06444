-- floor_to_slot: reference result in DuckDB SQL over views named after the tables.
SELECT DISTINCT ts, (date_trunc('hour', ts) + to_minutes(CAST(minute(ts) // 15 * 15 AS BIGINT))) AS slot FROM readings
