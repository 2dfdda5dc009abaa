SELECT reading_id, plant_id, common_name, scientific_name, moisture, temperature, recording_taken, last_watered,
    botanist_name, city, country
FROM newest_readings
LEFT JOIN botanists USING (botanist_id)
LEFT JOIN locations USING (location_id)
LEFT JOIN countries USING (country_id)
ORDER BY plant_id
