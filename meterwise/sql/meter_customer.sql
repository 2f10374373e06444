-- meter_customer: reference result in DuckDB SQL over views named after the tables.
SELECT mp.meter_id, c.customer_code FROM meter_points mp LEFT JOIN customers c ON c.customer_id = mp.customer_id
