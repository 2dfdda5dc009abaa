WITH located AS (
    SELECT readings.*, plants.location_id, locations.country_id
    FROM readings LEFT JOIN plants USING (plant_id) LEFT JOIN locations USING (location_id)
    WHERE CAST(recording_taken AS DATE) = DATE '2026-05-13'
)
SELECT CASE grouping(country_id, location_id) WHEN 0 THEN 'location' WHEN 1 THEN 'country' ELSE 'fleet' END AS level,
    country_id, location_id, count(*) AS reading_count, count(DISTINCT plant_id) AS plant_count,
    count(*) FILTER (moisture < 20) AS critical_readings,
    avg(moisture) AS avg_moisture, avg(temperature) AS avg_temperature
FROM located
GROUP BY ROLLUP (country_id, location_id)
HAVING count(*) > 0
