WITH waterings AS (
    SELECT DISTINCT plant_id, last_watered AS watered_at
    FROM readings
    WHERE plant_id IS NOT NULL AND last_watered IS NOT NULL
), instants AS (
    SELECT plant_id, recording_taken AS time, arg_min(moisture, id) AS earliest, arg_max(moisture, id) AS latest
    FROM placed_readings
    WHERE moisture IS NOT NULL
    GROUP BY ALL
)
SELECT w.plant_id, watered_at,
    date_diff('second', lag(watered_at) OVER (PARTITION BY w.plant_id ORDER BY watered_at), watered_at)
        AS seconds_since_previous,
    b.latest AS moisture_before,
    a.earliest AS moisture_after
FROM waterings w
ASOF LEFT JOIN instants b ON b.plant_id = w.plant_id AND b.time < watered_at
ASOF LEFT JOIN instants a ON a.plant_id = w.plant_id AND a.time >= watered_at
