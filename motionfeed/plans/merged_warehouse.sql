WITH versions AS (SELECT * FROM readings)
SELECT * FROM @current_versions
UNION ALL
SELECT * FROM warehouse_readings w WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.id = w.id)
