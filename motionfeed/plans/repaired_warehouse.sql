SELECT *, count(*) AS copies
FROM (SELECT * FROM warehouse_readings EXCEPT ALL SELECT * FROM warehouse_readings WHERE COLUMNS(*) IS NULL)
GROUP BY ALL
