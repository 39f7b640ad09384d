WITH files AS (
    SELECT file_name, min(landed_at) AS landed_at, count(*) AS line_count,
           count(*) FILTER (blank) AS blank_lines,
           count(*) FILTER (NOT blank AND doc IS NULL) AS malformed_lines,
           min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded,
           list(line_text ORDER BY line_no) AS content
    FROM @parsed_sensor_lines
    GROUP BY file_name
)
SELECT * EXCLUDE (content),
       nullif(first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name), file_name) AS copy_of
FROM files
