-- meter_list_scan: reference result in DuckDB SQL over views named after the tables.
SELECT DISTINCT meter_id FROM meter_list WHERE meter_id IS NOT NULL
