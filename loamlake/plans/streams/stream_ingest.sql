WITH mentioned AS (
    SELECT plant_id,
        first(common_name ORDER BY polled_at, response_id) AS common_name,
        first(city ORDER BY polled_at, response_id) AS city,
        count(*) FILTER (gives_reading) AS readings_added,
        max(taken) FILTER (gives_reading) AS latest_taken
    FROM timed_responses
    WHERE plant_id IS NOT NULL
    GROUP BY plant_id
)
SELECT m.plant_id, p.plant_id IS NULL AS is_new,
    if(is_new, m.common_name, p.common_name) AS common_name,
    if(is_new, m.city, l.city) AS city,
    readings_added, latest_taken
FROM mentioned m LEFT JOIN plants p ON p.plant_id = m.plant_id LEFT JOIN locations l USING (location_id)
