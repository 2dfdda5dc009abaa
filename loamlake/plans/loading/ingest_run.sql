WITH batch AS (
    SELECT * FROM timed_responses SEMI JOIN swept_responses USING (response_id)
), stored_cities AS (
    SELECT city, country
    FROM locations LEFT JOIN countries USING (country_id)
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY location_id) = 1
), cities AS (
    SELECT * FROM stored_cities
    UNION ALL
    SELECT city, country
    FROM batch ANTI JOIN locations ON batch.city IS NOT DISTINCT FROM locations.city
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY response_id) = 1
), new_plants AS (
    SELECT plant_id, common_name, city
    FROM batch ANTI JOIN plants USING (plant_id)
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY response_id) = 1
), origins AS (
    SELECT plant_id, common_name, city, country
    FROM plants LEFT JOIN locations USING (location_id) LEFT JOIN countries USING (country_id)
    UNION ALL
    SELECT new_plants.*, cities.country FROM new_plants JOIN cities ON new_plants.city IS NOT DISTINCT FROM cities.city
)
SELECT response_id, plant_id, taken AS recording_taken, watered AS last_watered, moisture, temperature, botanist_name,
    origins.common_name, origins.city, origins.country
FROM batch JOIN origins USING (plant_id)
WHERE gives_reading
