WITH numbered AS (
    SELECT *,
        sum(CAST(moisture >= 20 AS INTEGER)) OVER (PARTITION BY plant_id ORDER BY recording_taken, id) AS wet_so_far
    FROM placed_readings
    WHERE moisture IS NOT NULL
), episodes AS (
    SELECT plant_id, wet_so_far, arg_min(id, (recording_taken, id)) AS first_id, min(recording_taken) AS started_at,
        count(*) AS reading_count, min(moisture) AS lowest_moisture
    FROM numbered
    WHERE moisture < 20
    GROUP BY ALL
)
SELECT first_id, e.plant_id, started_at, reading_count, lowest_moisture, wet.recording_taken AS recovered_at,
    date_diff('second', started_at, recovered_at) AS seconds_to_recover
FROM episodes e
LEFT JOIN (SELECT * FROM numbered WHERE moisture >= 20) wet
    ON wet.plant_id = e.plant_id AND wet.wet_so_far = e.wet_so_far + 1
