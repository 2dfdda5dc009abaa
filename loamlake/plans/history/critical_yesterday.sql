SELECT plant_id, common_name, scientific_name, avg_moisture, avg_temperature, moisture_outliers
FROM archive_summaries
WHERE avg_moisture < 20 AND partition_0 = '2026' AND partition_1 = '05' AND partition_2 = '10'
ORDER BY avg_moisture
