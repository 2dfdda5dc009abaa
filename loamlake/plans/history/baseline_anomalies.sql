WITH measured AS (
    SELECT * FROM daily_values UNPIVOT (value FOR measure IN (moisture, temperature))
)
SELECT today.plant_id, today.summary_date, today.measure, today.value AS daily_value, count(*) AS baseline_days,
    avg(past.value) AS baseline_mean, (today.value - avg(past.value)) / stddev_samp(past.value) AS z_score
FROM measured today
JOIN measured past
    ON past.plant_id = today.plant_id AND past.measure = today.measure
    AND today.summary_date - past.summary_date BETWEEN 1 AND 30
GROUP BY today.plant_id, today.summary_date, today.measure, today.value
HAVING baseline_days >= 10 AND min(past.value) < max(past.value) AND abs(z_score) > 3
