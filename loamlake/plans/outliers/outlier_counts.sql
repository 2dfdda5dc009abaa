SELECT reading_date, plant_id,
    count(*) FILTER (verdict = 'kept') AS kept_count,
    count(*) FILTER (verdict = 'temperature_outlier') AS temperature_outliers,
    count(*) FILTER (verdict = 'moisture_outlier') AS moisture_outliers
FROM judged_readings
GROUP BY ALL
