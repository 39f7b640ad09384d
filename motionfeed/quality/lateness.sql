WITH used AS (
    SELECT device,
           epoch_us(max(creation_time) OVER earlier) - epoch_us(creation_time) AS behind
    FROM readings
    WHERE creation_time <= arrival_time + INTERVAL 60 SECOND
    WINDOW earlier AS (ORDER BY arrival_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
),
allowances AS (SELECT CAST(unnest([0, 10, 60, 600, 3600, 86400]) AS BIGINT) AS allowance_seconds)
SELECT allowance_seconds,
       (SELECT count(*) FROM used) AS row_count,
       count(behind) AS late_rows,
       count(DISTINCT device) AS late_devices,
       count(behind) / (SELECT nullif(count(*), 0) FROM used) AS late_share
FROM allowances LEFT JOIN used ON behind > allowance_seconds * 1000000
GROUP BY allowance_seconds
