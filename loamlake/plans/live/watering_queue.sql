WITH current_readings AS (
    SELECT * FROM newest_readings QUALIFY reading_id = max(reading_id) OVER (PARTITION BY plant_id)
)
SELECT plant_id, botanist_id,
    row_number() OVER (PARTITION BY botanist_id ORDER BY moisture, last_watered NULLS LAST, plant_id) AS position,
    common_name, moisture, last_watered, email
FROM current_readings LEFT JOIN botanists USING (botanist_id)
WHERE moisture < 40
