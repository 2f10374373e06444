-- filter_meters: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM readings WHERE meter_id IN (SELECT meter_id FROM meter_list)
