SELECT device, time_bucket(INTERVAL 10 SECOND, creation_time) - to_seconds(back) AS window_start,
       count(*) AS samples, sqrt(avg(magnitude * magnitude)) AS rms_magnitude, max(magnitude) AS max_magnitude
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM @motion_samples)
GROUP BY ALL
