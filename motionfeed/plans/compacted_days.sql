-- The report of a compaction, without the number of files.
SELECT CAST(arrival_time AS DATE) AS arrival_date, count(*) AS row_count, count(DISTINCT device) AS devices,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM readings
GROUP BY ALL
