WITH first_botanists AS (
    SELECT * FROM botanists QUALIFY row_number() OVER (PARTITION BY botanist_name ORDER BY botanist_id) = 1
), pairs(dimension, stored_id, attribute, incoming_value, stored_value, polled_at) AS (
    SELECT 'plants', plant_id, 'common_name', s.common_name, p.common_name, polled_at
    FROM staged_readings s JOIN plants p USING (plant_id)
    UNION ALL
    SELECT 'plants', plant_id, 'scientific_name', if(len(s.scientific_name) = 0, '', s.scientific_name[1]),
        p.scientific_name, polled_at
    FROM staged_readings s JOIN plants p USING (plant_id)
    UNION ALL
    SELECT 'botanists', botanist_id, 'email', s.email, b.email, polled_at
    FROM staged_readings s JOIN first_botanists b USING (botanist_name)
    UNION ALL
    SELECT 'botanists', botanist_id, 'phone', left(s.phone, 20), b.phone, polled_at
    FROM staged_readings s JOIN first_botanists b USING (botanist_name)
)
SELECT * EXCLUDE (polled_at), count(*) AS row_count, min(polled_at) AS first_polled_at
FROM pairs
WHERE incoming_value IS NOT NULL AND incoming_value IS DISTINCT FROM stored_value
GROUP BY ALL
