WITH new AS (SELECT CAST(arrival_time AS DATE) AS day, count(*) AS n FROM readings GROUP BY ALL),
old AS (SELECT CAST(arrival_time AS DATE) AS day, count(*) AS n FROM warehouse_readings GROUP BY ALL),
differing AS (
    SELECT CAST(arrival_time AS DATE) AS day
    FROM ((SELECT * FROM readings EXCEPT ALL SELECT * FROM warehouse_readings)
          UNION ALL
          (SELECT * FROM warehouse_readings EXCEPT ALL SELECT * FROM readings))
)
SELECT coalesce(new.day, old.day) AS arrival_date,
       CASE WHEN old.n IS NULL THEN 'added'
            WHEN new.n IS NULL THEN 'untouched'
            WHEN EXISTS (SELECT 1 FROM differing WHERE differing.day IS NOT DISTINCT FROM new.day) THEN 'replaced'
            ELSE 'equal'
       END AS load_action,
       coalesce(old.n, 0) AS rows_before,
       coalesce(new.n, old.n) AS rows_after
FROM new FULL JOIN old ON new.day IS NOT DISTINCT FROM old.day
