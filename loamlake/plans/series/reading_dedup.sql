SELECT id, plant_id, recording_taken, moisture, temperature,
    count(*) OVER same AS copies,
    count(DISTINCT (moisture, temperature)) OVER same > 1 AS conflicting
FROM placed_readings
WINDOW same AS (PARTITION BY plant_id, recording_taken)
QUALIFY id = min(id) OVER same
UNION ALL
SELECT id, plant_id, recording_taken, moisture, temperature, 1, false
FROM readings
WHERE plant_id IS NULL OR recording_taken IS NULL
