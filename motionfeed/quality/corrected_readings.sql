WITH placed AS (
    SELECT *, epoch_us(arrival_time) - epoch_us(creation_time) AS delay,
           CASE WHEN arrival_time >= '1971-01-01' THEN date_trunc('hour', creation_time) END AS hour,
           CASE WHEN abs(delay) > 60 * 86400000000 THEN epoch_us(arrival_time) // 600000000 ELSE 0 END AS slot
    FROM readings
), stretches AS (
    SELECT device, hour, slot, min(delay) AS shift, {'at': epoch_us(hour), 'shift': min(delay)} AS mark
    FROM placed
    WHERE hour IS NOT NULL
    GROUP BY device, hour, slot
), neighbours AS (
    SELECT *, [lag(mark, 2) OVER w, lag(mark) OVER w, lead(mark) OVER w, lead(mark, 2) OVER w] AS near
    FROM stretches
    WINDOW w AS (PARTITION BY device ORDER BY hour, slot)
), judged AS (
    SELECT placed.* EXCLUDE (delay, hour, slot), shift,
           CASE WHEN shift IS NULL THEN 'unknown'
                WHEN least(abs(delay), abs(shift)) <= 60000000 THEN 'ok'
                WHEN delay - shift < abs(delay) AND (shift < 0 OR shift > 60 * 86400000000 OR len(
                    [n FOR n IN near IF abs(n['at'] - mark['at']) > 3600000000 AND abs(n['shift'] - shift) <= 60000000]
                ) > 0) THEN 'corrected'
                ELSE 'uncertain'
           END AS clock_status
    FROM placed LEFT JOIN neighbours USING (device, hour, slot)
)
SELECT * EXCLUDE (shift, clock_status),
       creation_time + to_microseconds(CASE clock_status WHEN 'corrected' THEN shift ELSE 0 END) AS corrected_time,
       clock_status
FROM judged
