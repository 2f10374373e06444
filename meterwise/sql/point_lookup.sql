-- point_lookup: reference result in DuckDB SQL over views named after the tables.
SELECT strftime(ts, '%d/%m/%Y %H:%M') AS ts_text, CASE WHEN CAST(value AS VARCHAR) LIKE '%.%' THEN regexp_replace(regexp_replace(CAST(value AS VARCHAR), '0+$', ''), '\.$', '') ELSE CAST(value AS VARCHAR) END AS value_text, meter_id
FROM readings
WHERE channel = 'kwh_imp' AND ts = TIMESTAMP '2023-06-01 00:00:00'
  AND meter_id IN (SELECT meter_id FROM meter_list)
