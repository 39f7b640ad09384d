WITH labels AS (
    SELECT id, gt, min(arrival_time) AS arrived
    FROM readings
    WHERE id IS NOT NULL AND arrival_time IS NOT NULL AND gt IS NOT NULL
    GROUP BY id, gt
), per_id AS (
    SELECT first(gt ORDER BY arrived, gt) AS from_gt, last(gt ORDER BY arrived, gt) AS to_gt,
           min(arrived) = max(arrived) AS is_tie
    FROM labels
    GROUP BY id
)
SELECT from_gt, to_gt, count(*) FILTER (NOT is_tie) AS corrections, count(*) FILTER (is_tie) AS ties,
       count(*) / sum(count(*)) OVER (PARTITION BY from_gt) AS share
FROM per_id
GROUP BY from_gt, to_gt
QUALIFY from_gt <> to_gt
