-- shared_devices: reference result in DuckDB SQL over views named after the tables.
SELECT device_id, count(*) AS meters FROM meter_points WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(*) >= 2
