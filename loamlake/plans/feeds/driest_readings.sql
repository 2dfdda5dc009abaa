WITH cleaned AS (
    SELECT * REPLACE (
        if(isnan(moisture), NULL, moisture) AS moisture, if(isnan(temperature), NULL, temperature) AS temperature
    )
    FROM staged_readings
)
SELECT polled_at,
    CAST(row_number() OVER (PARTITION BY polled_at ORDER BY moisture NULLS LAST, staged_id) AS INTEGER) AS position,
    staged_id, plant_id, botanist_name, recording_taken, last_watered, moisture, temperature
FROM cleaned
QUALIFY position <= 5
