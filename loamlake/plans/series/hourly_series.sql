SELECT plant_id, date_trunc('hour', recording_taken) AS hour_start, count(*) AS reading_count,
    avg(moisture) AS avg_moisture, min(moisture) AS min_moisture, max(moisture) AS max_moisture,
    last(moisture ORDER BY recording_taken, id) FILTER (moisture IS NOT NULL) AS last_moisture,
    avg(temperature) AS avg_temperature
FROM placed_readings
GROUP BY ALL
