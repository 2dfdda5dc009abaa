SELECT plants.plant_id, common_name, max(recording_taken) AS last_seen,
    date_diff('second', last_seen, TIMESTAMP '2026-05-13 23:40:00') AS silent_seconds
FROM plants
LEFT JOIN readings ON readings.plant_id = plants.plant_id AND recording_taken <= TIMESTAMP '2026-05-13 23:40:00'
GROUP BY plants.plant_id, common_name
HAVING last_seen IS NULL OR silent_seconds > 3600
