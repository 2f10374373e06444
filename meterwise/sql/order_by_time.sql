-- order_by_time: reference result in DuckDB SQL over views named after the tables.
SELECT meter_id,
       CAST(row_number() OVER (PARTITION BY meter_id ORDER BY ts, value ASC NULLS LAST, received_at) AS INTEGER) AS position,
       strftime(ts, '%d/%m/%Y %H:%M') AS ts_text, CASE WHEN CAST(value AS VARCHAR) LIKE '%.%' THEN regexp_replace(regexp_replace(CAST(value AS VARCHAR), '0+$', ''), '\.$', '') ELSE CAST(value AS VARCHAR) END AS value_text
FROM readings
WHERE channel = 'kwh_imp' AND meter_id IN (SELECT meter_id FROM meter_list)
  AND ts >= TIMESTAMP '2023-06-01 00:00:00' AND ts < TIMESTAMP '2023-06-02 00:00:00'
