-- next_slot: reference result in DuckDB SQL over views named after the tables.
SELECT meter_id, last_ts + INTERVAL 15 MINUTE AS next_ts FROM checkpoints WHERE last_ts IS NOT NULL
