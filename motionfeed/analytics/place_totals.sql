SELECT CAST(3 - grouping(country) - grouping(state_province) - grouping(city) AS INTEGER) AS depth,
       country, state_province, city,
       count(*) AS row_count, count(DISTINCT device) AS devices, count(DISTINCT user_name) AS users
FROM readings
GROUP BY ROLLUP (country, state_province, city)
