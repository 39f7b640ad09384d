WITH baselines AS (
    SELECT model, gt, avg(magnitude) AS baseline_mean, stddev_pop(magnitude) AS baseline_std
    FROM @measured_readings
    GROUP BY model, gt
    HAVING count(magnitude) >= 30
)
SELECT partition_id, sequence_number, device, model, gt, magnitude, baseline_mean, baseline_std
FROM @measured_messages JOIN baselines USING (model, gt)
WHERE abs(magnitude - baseline_mean) > 4 * baseline_std + 0.001
