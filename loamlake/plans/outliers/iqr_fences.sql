WITH tested AS (
    SELECT reading_date, plant_id, 'temperature' AS measure, temperature AS value FROM judged_readings
    UNION ALL
    SELECT reading_date, plant_id, 'moisture', moisture FROM judged_readings WHERE temperature_ok
)
SELECT reading_date, plant_id, measure, count(*) AS value_count,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence
FROM tested
WHERE value IS NOT NULL
GROUP BY reading_date, plant_id, measure
