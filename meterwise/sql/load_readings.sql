-- load_readings: reference result in DuckDB SQL over views named after the tables.
SELECT * FROM readings
WHERE meter_id IS NOT NULL AND ts IS NOT NULL AND channel IS NOT NULL
  AND ((channel IN ('kwh_imp', 'kwh_exp', 'kvarh_imp', 'kvarh_exp') AND phase IS NULL)
       OR (channel = 'pf' AND phase BETWEEN 0 AND 3)
       OR (channel IN ('i', 'v', 'ang', 'thdi', 'thdv') AND phase BETWEEN 0 AND 2))
