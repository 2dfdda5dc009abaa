WITH fresh AS (
    SELECT *, CASE WHEN moisture < 20 THEN 'Critical' WHEN moisture < 40 THEN 'Warning' ELSE 'Healthy' END AS status
    FROM placed_readings
    WHERE moisture IS NOT NULL
    QUALIFY recording_taken = max(recording_taken) OVER (PARTITION BY plant_id ORDER BY id)
)
SELECT id, plant_id, recording_taken, moisture,
    lag(status, 1, 'Healthy') OVER (PARTITION BY plant_id ORDER BY id) AS from_status, status AS to_status
FROM fresh
QUALIFY from_status <> to_status
