WITH initial AS (WITH versions AS (SELECT * FROM readings) SELECT * FROM @current_versions),
merged AS (
    WITH versions AS (SELECT * FROM readings UNION ALL SELECT * FROM @consumed_readings)
    SELECT * FROM @current_versions
),
same AS (SELECT * FROM initial INTERSECT SELECT * FROM merged)
SELECT *,
       CASE WHEN id IN (SELECT id FROM same) THEN 'unchanged'
            WHEN id IN (SELECT id FROM initial) THEN 'updated'
            ELSE 'inserted'
       END AS outcome
FROM merged
