WITH samples AS (
    SELECT DISTINCT device, creation_time, gt, x, y, z, time_bucket(INTERVAL 5 SECOND, creation_time) AS window_start
    FROM @motion_samples
), centred AS (
    SELECT device, window_start, (epoch_us(creation_time) - epoch_us(window_start)) / 1e6 AS t,
           count(*) OVER w AS n, count(DISTINCT creation_time) OVER w AS k,
           epoch_us(max(creation_time) OVER w) - epoch_us(min(creation_time) OVER w) AS span,
           [x - avg(x) OVER w, y - avg(y) OVER w, z - avg(z) OVER w] AS v
    FROM samples
    WINDOW w AS (PARTITION BY device, window_start)
    QUALIFY n >= 8
), axes AS (
    SELECT device, window_start, n, tenths, 2 * tenths * span < (k - 1) * 10000000 AS is_visible,
           sum(v[axis] * cos(pi() * tenths / 5 * t)) ** 2 + sum(v[axis] * sin(pi() * tenths / 5 * t)) ** 2 AS power
    FROM centred, range(5, 41) AS candidates(tenths), range(1, 4) AS numbers(axis)
    GROUP BY device, window_start, n, tenths, is_visible, axis
), spectrum AS (
    SELECT device, window_start, n, tenths, 2 * sqrt(sum(power) FILTER (is_visible)) / n AS strength,
           max(strength) OVER (PARTITION BY device, window_start) AS peak
    FROM axes
    GROUP BY device, window_start, n, tenths
)
SELECT device, window_start, n AS samples,
       min(tenths) FILTER (peak >= 1e-6 AND strength >= peak - 1e-9) / 10 AS frequency_hz,
       max(strength) FILTER (peak >= 1e-6) AS amplitude
FROM spectrum
GROUP BY device, window_start, n
