SELECT count(DISTINCT plant_id) AS total_plants, count(*) AS total_readings,
    avg(moisture) AS avg_moisture, avg(temperature) AS avg_temperature,
    min(recording_taken) AS first_reading, max(recording_taken) AS latest_reading
FROM readings
WHERE CAST(recording_taken AS DATE) = DATE '2026-05-13'
