WITH kept AS @final_labels,
marked AS (
    SELECT *, creation_time <= lag(creation_time) OVER w + INTERVAL 30 SECOND AND gt = lag(gt) OVER w AS goes_on
    FROM kept
    WINDOW w AS (PARTITION BY device ORDER BY creation_time)
),
numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY device ORDER BY creation_time) AS run
    FROM marked
)
SELECT device, min(creation_time) AS bout_start, max(creation_time) AS bout_end, gt, count(*) AS samples,
       epoch_us(bout_end) - epoch_us(bout_start) AS duration_us
FROM numbered
GROUP BY device, run, gt
