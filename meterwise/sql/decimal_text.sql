-- decimal_text: reference result in DuckDB SQL over views named after the tables.
SELECT DISTINCT value, CASE WHEN CAST(value AS VARCHAR) LIKE '%.%' THEN regexp_replace(regexp_replace(CAST(value AS VARCHAR), '0+$', ''), '\.$', '') ELSE CAST(value AS VARCHAR) END AS text FROM readings
