WITH marked AS (
    SELECT *, botanist_id IS DISTINCT FROM lag(botanist_id) OVER plant AS takes_over,
        row_number() OVER plant AS turn, count(*) OVER (PARTITION BY plant_id) AS turns
    FROM placed_readings
    WHERE botanist_id IS NOT NULL
    WINDOW plant AS (PARTITION BY plant_id ORDER BY recording_taken, id)
)
SELECT plant_id, row_number() OVER periods AS period_number, botanist_id, recording_taken AS valid_from,
    lead(recording_taken) OVER periods AS valid_to, lead(turn, 1, turns + 1) OVER periods - turn AS reading_count
FROM marked
WHERE takes_over
WINDOW periods AS (PARTITION BY plant_id ORDER BY turn)
