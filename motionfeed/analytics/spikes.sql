SELECT *, count(*) OVER w AS history_samples, avg(magnitude) OVER w AS history_mean,
       stddev_pop(magnitude) OVER w AS history_std
FROM (SELECT device, creation_time, max(magnitude) AS magnitude FROM @motion_samples GROUP BY ALL)
WINDOW w AS (PARTITION BY device ORDER BY epoch_us(creation_time) RANGE BETWEEN 10000000 PRECEDING AND 1 PRECEDING)
QUALIFY history_samples >= 10 AND abs(magnitude - history_mean) > greatest(5 * history_std, 5)
