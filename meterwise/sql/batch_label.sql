-- batch_label: reference result in DuckDB SQL over views named after the tables.
SELECT DISTINCT received_at AS now, strftime((date_trunc('hour', received_at) + to_minutes(CAST(minute(received_at) // 15 * 15 AS BIGINT))), '%Y%m%d%H%M') AS slot_label,
       strftime((date_trunc('hour', received_at) + to_minutes(CAST(minute(received_at) // 15 * 15 AS BIGINT))) - INTERVAL 15 MINUTE, '%Y%m%d%H%M') AS cutoff_label
FROM readings
