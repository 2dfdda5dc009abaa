SELECT plant_id, coalesce(common_name, '') AS common_name, coalesce(scientific_name, '') AS scientific_name,
    avg_temperature, avg_moisture, temperature_outliers, moisture_outliers
FROM archive_summaries
WHERE partition_0 = '2026' AND partition_1 = '05' AND partition_2 = '10'
