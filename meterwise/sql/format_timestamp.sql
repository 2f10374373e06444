-- format_timestamp: reference result in DuckDB SQL over views named after the tables.
SELECT DISTINCT ts, strftime(ts, '%Y-%m-%d %H:%M') AS iso_text, strftime(ts, '%d/%m/%Y %H:%M') AS dayfirst_text FROM readings
