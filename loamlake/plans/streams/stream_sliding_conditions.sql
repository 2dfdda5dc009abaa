WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, recording_taken) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM placed_readings
    WHERE moisture IS NOT NULL
)
SELECT plant_id, window_start, count(*) AS reading_count, avg(moisture) AS avg_moisture, max(moisture) AS max_moisture
FROM windowed
GROUP BY ALL
HAVING count(DISTINCT recording_taken) >= 2 AND max(moisture) < 20
