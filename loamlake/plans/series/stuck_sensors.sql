WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY plant_id ORDER BY recording_taken, id)
            - row_number() OVER (PARTITION BY plant_id, moisture, temperature ORDER BY recording_taken, id) AS run
    FROM placed_readings
    WHERE moisture IS NOT NULL AND temperature IS NOT NULL
)
SELECT plant_id, min(recording_taken) AS started_at, max(recording_taken) AS ended_at, count(*) AS reading_count,
    moisture, temperature
FROM numbered
GROUP BY plant_id, moisture, temperature, run
HAVING count(DISTINCT recording_taken) >= 4 AND epoch(ended_at - started_at) >= 3600
