WITH changes AS (
    SELECT device, lag(gt) OVER w AS from_gt, gt AS to_gt
    FROM @final_labels
    WINDOW w AS (PARTITION BY device ORDER BY creation_time)
    QUALIFY from_gt <> to_gt AND creation_time <= lag(creation_time) OVER w + INTERVAL 30 SECOND
)
SELECT from_gt, to_gt, count(*) AS transitions, count(DISTINCT device) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY from_gt) AS probability
FROM changes
GROUP BY from_gt, to_gt
