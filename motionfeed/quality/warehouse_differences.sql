WITH stored AS (SELECT id, count(*) AS n FROM readings GROUP BY id),
loaded AS (SELECT id, count(*) AS n FROM warehouse_readings GROUP BY id),
lacking AS (
    (SELECT * FROM readings EXCEPT SELECT * FROM warehouse_readings)
    UNION ALL
    (SELECT * FROM warehouse_readings EXCEPT SELECT * FROM readings)
),
surplus AS (
    (SELECT * FROM readings EXCEPT ALL SELECT * FROM warehouse_readings)
    UNION ALL
    (SELECT * FROM warehouse_readings EXCEPT ALL SELECT * FROM readings)
)
SELECT id,
       CASE WHEN loaded.n IS NULL THEN 'missing'
            WHEN stored.n IS NULL THEN 'extra'
            WHEN id IN (SELECT id FROM lacking) THEN 'different'
            ELSE 'count_only'
       END AS status,
       coalesce(stored.n, 0) AS table_rows,
       coalesce(loaded.n, 0) AS warehouse_rows
FROM stored FULL JOIN loaded USING (id)
WHERE id IN (SELECT id FROM surplus)
