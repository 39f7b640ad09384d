SELECT user_name, gt, count(*) AS row_count, count(DISTINCT device) AS devices,
       count(DISTINCT CAST(creation_time AS DATE)) AS active_days,
       count(*) / sum(count(*)) OVER (PARTITION BY user_name) AS user_share,
       avg(magnitude) AS mean_magnitude, max(magnitude) AS max_magnitude
FROM @measured_readings
WHERE user_name IS NOT NULL
GROUP BY user_name, gt
