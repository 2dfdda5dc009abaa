WITH gaps AS (
    SELECT *, epoch(recording_taken - lag(recording_taken) OVER plant) > 3600 AS after_outage
    FROM placed_readings
    WINDOW plant AS (PARTITION BY plant_id ORDER BY recording_taken, id)
), numbered AS (
    SELECT *, count(*) FILTER (after_outage) OVER (PARTITION BY plant_id ORDER BY recording_taken, id) AS outages
    FROM gaps
)
SELECT plant_id, min(recording_taken) AS first_reading, max(recording_taken) AS last_reading, count(*) AS reading_count
FROM numbered
GROUP BY plant_id, outages
