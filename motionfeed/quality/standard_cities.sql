SELECT country, state_province, city, count(*) AS row_count,
       trim(first(city) OVER same_city, E' \t\r\n') AS standard_city
FROM readings
WHERE city IS NOT NULL
GROUP BY country, state_province, city
WINDOW same_city AS (
    PARTITION BY country, state_province, lower(nfc_normalize(trim(city, E' \t\r\n'))) ORDER BY count(*) DESC, city
)
