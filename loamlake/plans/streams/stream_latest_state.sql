SELECT plant_id, id AS reading_id, recording_taken, moisture, temperature, last_watered, botanist_id,
    CASE WHEN moisture < 20 THEN 'Critical' WHEN moisture < 40 THEN 'Warning' ELSE 'Healthy' END AS health_status
FROM placed_readings
QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY recording_taken DESC, id DESC) = 1
