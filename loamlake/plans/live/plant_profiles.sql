WITH chosen AS (
    SELECT * FROM plants WHERE common_name <> '' QUALIFY plant_id = min(plant_id) OVER (PARTITION BY common_name)
), shown AS (
    SELECT * EXCLUDE (common_name, scientific_name, location_id)
    FROM newest_readings
    QUALIFY reading_id = min(reading_id) OVER (PARTITION BY plant_id)
)
SELECT common_name, plant_id, scientific_name,
    coalesce(city || ', ' || country, city, country) AS origin,
    printf('%.4f, %.4f', lat, long) AS coordinates,
    moisture, temperature, last_watered, recording_taken, botanist_name,
    CASE
        WHEN reading_id IS NULL THEN NULL
        WHEN moisture < 20 THEN 'Critical'
        WHEN moisture < 40 THEN 'Warning'
        ELSE 'Healthy'
    END AS health_status
FROM chosen
LEFT JOIN shown USING (plant_id)
LEFT JOIN botanists USING (botanist_id)
LEFT JOIN locations USING (location_id)
LEFT JOIN countries USING (country_id)
