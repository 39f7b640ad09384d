WITH sides AS (
    SELECT true AS is_stored, model, x, y, z FROM readings
    UNION ALL
    SELECT false, model, x, y, z FROM @parsed_messages
), shares AS (
    SELECT model, axis, is_stored,
           sum(is_stored::INT) OVER so_far / nullif(sum(is_stored::INT) OVER whole, 0)
               - sum((NOT is_stored)::INT) OVER so_far / nullif(sum((NOT is_stored)::INT) OVER whole, 0) AS gap
    FROM (SELECT is_stored, model, unnest(['x', 'y', 'z']) AS axis, unnest([x, y, z]) AS value FROM sides)
    WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY model, axis), so_far AS (PARTITION BY model, axis ORDER BY value)
)
SELECT model, axis, count(*) FILTER (is_stored) AS stored_samples, count(*) FILTER (NOT is_stored) AS topic_samples,
       max(abs(gap)) AS distance
FROM shares
GROUP BY model, axis
