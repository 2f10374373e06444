-- filter_time_range: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM readings WHERE ts BETWEEN TIMESTAMP '2023-06-01 00:00:00' AND TIMESTAMP '2023-06-01 23:45:00'
