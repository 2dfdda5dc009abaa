WITH chosen AS (
    SELECT common_name FROM plants WHERE common_name <> '' ORDER BY plant_id LIMIT 1
), compared AS (
    SELECT plants.common_name
    FROM plants JOIN chosen ON plants.common_name IS DISTINCT FROM chosen.common_name
    ORDER BY plant_id
    LIMIT 2
), names AS (
    SELECT * FROM chosen WHERE EXISTS (SELECT 1 FROM compared) UNION SELECT * FROM compared
)
SELECT id AS reading_id, plant_id, plants.common_name, recording_taken, moisture, temperature
FROM readings JOIN plants USING (plant_id) JOIN names ON plants.common_name IS NOT DISTINCT FROM names.common_name
WHERE CAST(recording_taken AS DATE) = DATE '2026-05-13'
ORDER BY recording_taken
