SELECT id, plant_id, recording_taken, moisture, temperature, last_watered, botanist_id
FROM judged_readings
WHERE verdict = 'kept'
