-- The outlier-cleaned summary of every named plant and day.
SELECT reading_date AS summary_date, plant_id, common_name, scientific_name,
    round_even(avg(temperature) FILTER (verdict = 'kept') * 100, 0) / 100 AS avg_temperature,
    round_even(avg(moisture) FILTER (verdict = 'kept') * 100, 0) / 100 AS avg_moisture,
    count(*) FILTER (verdict = 'temperature_outlier') AS temperature_outliers,
    count(*) FILTER (verdict = 'moisture_outlier') AS moisture_outliers
FROM judged_readings JOIN plants USING (plant_id)
WHERE common_name IS NOT NULL AND scientific_name IS NOT NULL
GROUP BY ALL
HAVING bool_or(verdict = 'kept')
