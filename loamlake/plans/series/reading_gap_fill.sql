WITH measured AS (
    SELECT * FROM placed_readings UNPIVOT INCLUDE NULLS (value FOR measure IN (moisture, temperature))
), points AS (
    SELECT plant_id, measure, recording_taken AS time, avg(value) AS value
    FROM measured
    WHERE value IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT * FROM measured WHERE value IS NULL
)
SELECT id, g.measure, g.plant_id, recording_taken, b.time AS before_time, a.time AS after_time,
    CASE
        WHEN a.time = b.time THEN b.value
        ELSE b.value + (a.value - b.value) * epoch(recording_taken - b.time) / epoch(a.time - b.time)
    END AS estimate
FROM gaps g
ASOF LEFT JOIN points b ON b.plant_id = g.plant_id AND b.measure = g.measure AND b.time <= g.recording_taken
ASOF LEFT JOIN points a ON a.plant_id = g.plant_id AND a.measure = g.measure AND a.time >= g.recording_taken
