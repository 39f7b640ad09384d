WITH as_text AS (
    SELECT CAST(COLUMNS(*) AS VARCHAR)
    FROM (SELECT * REPLACE (if(x = 0, 0, x) AS x, if(y = 0, 0, y) AS y, if(z = 0, 0, z) AS z) FROM readings)
),
counts AS (
    SELECT column_name, value, count(*) AS n
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(if(value IS NULL, n, 0)) AS BIGINT) AS null_count,
       count(value) AS distinct_count,
       max(if(value IS NULL, 0, n)) AS top_count,
       CASE WHEN column_name NOT IN ('arrival_time', 'creation_time', 'reading_index', 'x', 'y', 'z')
            THEN max(strlen(value)) END AS max_bytes,
       CASE WHEN column_name IN ('x', 'y', 'z')
            THEN CAST(sum(if(value IN ('nan', '-nan', 'inf', '-inf'), n, 0)) AS BIGINT) END AS non_finite_count
FROM counts
GROUP BY column_name
