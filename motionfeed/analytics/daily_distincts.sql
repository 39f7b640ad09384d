-- The exact numbers that the daily sketches estimate.
SELECT CAST(arrival_time AS DATE) AS arrival_date, country, count(*) AS row_count,
       count(DISTINCT id) AS ids, count(DISTINCT device) AS devices, count(DISTINCT user_name) AS users
FROM readings
GROUP BY ALL
