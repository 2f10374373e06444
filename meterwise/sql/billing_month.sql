-- billing_month: reference result in DuckDB SQL over views named after the tables.
SELECT DISTINCT ts,
       CAST(year(date_trunc('minute', ts) - INTERVAL 1 MINUTE) AS INTEGER) AS period_year,
       CAST(month(date_trunc('minute', ts) - INTERVAL 1 MINUTE) AS INTEGER) AS period_month
FROM readings
