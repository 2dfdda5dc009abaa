SELECT reading_id, plant_id, if(moisture < 20, 'Critical', 'Warning') AS level, common_name, moisture, temperature,
    last_watered, botanist_name
FROM newest_readings LEFT JOIN botanists USING (botanist_id)
WHERE moisture < 40
