-- nan_to_null: reference result in DuckDB SQL over views named after the tables.
SELECT meter_id, ts, channel, phase, CAST(value AS DOUBLE) AS value FROM readings
