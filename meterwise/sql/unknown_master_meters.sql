-- unknown_master_meters: reference result in DuckDB SQL over views named after the tables.
WITH s AS (SELECT DISTINCT meter_id FROM subscriptions WHERE meter_id IS NOT NULL)
SELECT s.meter_id, 'no_meter_point' AS reason FROM s WHERE s.meter_id NOT IN (SELECT meter_id FROM meter_points)
UNION ALL
SELECT mp.meter_id, 'no_customer' FROM meter_points mp JOIN s ON s.meter_id = mp.meter_id
WHERE mp.customer_id IS NULL OR mp.customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT mp.meter_id, 'no_device' FROM meter_points mp JOIN s ON s.meter_id = mp.meter_id
WHERE mp.device_id IS NULL OR mp.device_id NOT IN (SELECT device_id FROM devices)
