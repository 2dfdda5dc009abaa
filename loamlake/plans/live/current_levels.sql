SELECT reading_id, plant_id, common_name, moisture, temperature,
    rank() OVER (ORDER BY moisture NULLS LAST) AS moisture_rank,
    rank() OVER (ORDER BY temperature NULLS LAST) AS temperature_rank
FROM newest_readings
