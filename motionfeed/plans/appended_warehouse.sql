SELECT * FROM warehouse_readings
UNION ALL
SELECT * FROM readings
