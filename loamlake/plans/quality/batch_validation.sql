WITH compared AS (
    SELECT *, first_value(common_name) OVER plant AS first_name, first_value(city) OVER plant AS first_city
    FROM staged_readings
    WINDOW plant AS (PARTITION BY plant_id ORDER BY staged_id)
)
SELECT staged_id, column_name, rule
FROM compared, LATERAL (VALUES
    ('plant_id', 'missing_key', plant_id IS NULL),
    ('phone', 'too_long', length(phone) > 20),
    ('common_name', 'too_long', length(common_name) > 255),
    ('scientific_name', 'too_long', length(scientific_name[1]) > 255),
    ('botanist_name', 'too_long', length(botanist_name) > 255),
    ('email', 'too_long', length(email) > 255),
    ('city', 'too_long', length(city) > 255),
    ('country', 'too_long', length(country) > 255),
    ('lat', 'not_a_number', NOT regexp_full_match(lat, '[+-]?\d+(\.\d+)?')),
    ('long', 'not_a_number', NOT regexp_full_match(long, '[+-]?\d+(\.\d+)?')),
    ('common_name', 'key_conflict', plant_id IS NOT NULL AND common_name IS DISTINCT FROM first_name),
    ('city', 'key_conflict', plant_id IS NOT NULL AND city IS DISTINCT FROM first_city)
) AS rules(column_name, rule, broken)
WHERE broken
