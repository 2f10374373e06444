-- parse_timestamp: reference result in DuckDB SQL over views named after the tables.
SELECT DISTINCT text, parsed FROM (
  SELECT strftime(ts, '%Y-%m-%d %H:%M') AS text, date_trunc('minute', ts) AS parsed FROM readings
  UNION ALL
  SELECT strftime(ts, '%Y-%m-%d %H.%M') AS text, date_trunc('minute', ts) AS parsed FROM readings
)
