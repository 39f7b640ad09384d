WITH steps AS (
    SELECT device,
           CASE WHEN creation_time <= lag(creation_time) OVER w + INTERVAL 30 SECOND
                THEN reading_index - lag(reading_index) OVER w ELSE -1 END AS step
    FROM (SELECT DISTINCT device, creation_time, reading_index FROM readings)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW w AS (PARTITION BY device ORDER BY creation_time, reading_index)
)
SELECT device, count(*) AS received, count(*) FILTER (step < 0) AS recordings, count(*) FILTER (step > 1) AS gaps,
       CAST(sum(greatest(step - 1, 0)) AS BIGINT) AS lost, max(greatest(step - 1, 0)) AS longest_gap,
       lost / (lost + received) AS loss_rate
FROM steps
GROUP BY device
