WITH held AS (
    SELECT *,
        least(lead(recording_taken, 1, recording_taken) OVER plant, recording_taken + INTERVAL 1 HOUR) AS held_until,
        CAST(reading_date + 1 AS TIMESTAMP) AS midnight
    FROM placed_readings
    WHERE moisture IS NOT NULL
    WINDOW plant AS (PARTITION BY plant_id ORDER BY recording_taken, id)
), pieces(plant_id, reading_date, moisture, seconds) AS (
    SELECT plant_id, reading_date, moisture, date_diff('second', recording_taken, least(held_until, midnight)) FROM held
    UNION ALL
    SELECT plant_id, reading_date + 1, moisture, date_diff('second', midnight, held_until) FROM held
)
SELECT plant_id, reading_date,
    CAST(sum(if(moisture < 20, seconds, 0)) AS BIGINT) AS critical_seconds,
    CAST(sum(if(moisture >= 20 AND moisture < 40, seconds, 0)) AS BIGINT) AS warning_seconds,
    CAST(sum(if(moisture >= 40, seconds, 0)) AS BIGINT) AS healthy_seconds
FROM pieces
WHERE seconds > 0
GROUP BY ALL
