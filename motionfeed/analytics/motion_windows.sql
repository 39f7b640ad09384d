WITH samples AS (
    SELECT DISTINCT device, creation_time, gt, x, y, z, magnitude,
           time_bucket(INTERVAL 5 SECOND, creation_time) AS window_start
    FROM @motion_samples
),
voted AS (SELECT *, count(gt) OVER (PARTITION BY device, window_start, gt) AS votes FROM samples)
SELECT device, window_start, count(*) AS samples, first(gt ORDER BY votes DESC, gt) AS gt,
       avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z, avg(magnitude) AS mean_magnitude,
       stddev_pop(x) AS std_x, stddev_pop(y) AS std_y, stddev_pop(z) AS std_z, stddev_pop(magnitude) AS std_magnitude
FROM voted
GROUP BY device, window_start
HAVING count(*) >= 8
