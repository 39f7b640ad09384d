-- All magnitudes of each model and activity in order, among which the estimated quantiles must lie.
SELECT model, gt, list(magnitude ORDER BY magnitude) AS magnitudes
FROM @measured_readings
WHERE magnitude IS NOT NULL
GROUP BY model, gt
