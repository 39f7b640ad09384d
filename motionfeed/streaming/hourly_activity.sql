SELECT date_trunc('hour', creation_time) AS hour_start, country, gt,
       count(*) AS row_count, count(DISTINCT device) AS devices, avg(magnitude) AS mean_magnitude
FROM @measured_messages
WHERE enqueued_time BETWEEN creation_time - INTERVAL 1 MINUTE AND creation_time + INTERVAL 10 MINUTE
GROUP BY ALL
