-- is_month_end: reference result in DuckDB SQL over views named after the tables.
SELECT DISTINCT CAST(ts AS DATE) AS day, last_day(CAST(ts AS DATE)) = CAST(ts AS DATE) AS month_end FROM readings
