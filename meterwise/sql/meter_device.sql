-- meter_device: reference result in DuckDB SQL over views named after the tables.
SELECT mp.meter_id, d.device_no FROM meter_points mp LEFT JOIN devices d ON d.device_id = mp.device_id
