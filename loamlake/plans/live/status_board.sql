SELECT reading_id, plant_id, common_name, moisture, temperature, recording_taken, botanist_name,
    CASE WHEN moisture < 20 THEN 'red' WHEN moisture < 40 THEN 'yellow' ELSE 'green' END AS status
FROM newest_readings LEFT JOIN botanists USING (botanist_id)
