-- The usable answers, flattened.
WITH parts AS (
    SELECT *,
        doc -> '$.scientific_name' AS species,
        doc -> '$.botanist.name' AS person,
        doc -> '$.origin_location.latitude' AS latitude,
        doc -> '$.origin_location.longitude' AS longitude,
        ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numeric
    FROM classified_responses
    WHERE reason IS NULL
)
SELECT response_id, polled_at,
    CASE WHEN json_type(doc, '$.plant_id') IN numeric THEN try_cast(doc ->> '$.plant_id' AS BIGINT) END AS plant_id,
    doc ->> '$.name' AS common_name,
    CASE
        WHEN NOT list_contains(json_keys(doc), 'scientific_name') THEN ''
        WHEN json_type(species) <> 'ARRAY' THEN species ->> '$'
        WHEN json_array_length(species) = 0 THEN ''
        ELSE species ->> '$[0]'
    END AS scientific_name,
    CASE WHEN json_type(doc, '$.soil_moisture') IN numeric THEN CAST(doc ->> '$.soil_moisture' AS DOUBLE) END
        AS moisture,
    CASE WHEN json_type(doc, '$.temperature') IN numeric THEN CAST(doc ->> '$.temperature' AS DOUBLE) END
        AS temperature,
    doc ->> '$.last_watered' AS last_watered,
    doc ->> '$.recording_taken' AS recording_taken,
    CASE
        WHEN json_type(person) <> 'ARRAY' THEN person ->> '$'
        WHEN json_array_length(person) = 0 THEN ''
        ELSE person ->> '$[0]'
    END AS botanist_name,
    doc ->> '$.botanist.email' AS email,
    doc ->> '$.botanist.phone' AS phone,
    doc ->> '$.origin_location.city' AS city,
    doc ->> '$.origin_location.country' AS country,
    CASE
        WHEN json_type(latitude) IN numeric OR regexp_full_match(latitude ->> '$', '[+-]?\d+(\.\d+)?')
        THEN CAST(latitude ->> '$' AS DOUBLE)
    END AS lat,
    CASE
        WHEN json_type(longitude) IN numeric OR regexp_full_match(longitude ->> '$', '[+-]?\d+(\.\d+)?')
        THEN CAST(longitude ->> '$' AS DOUBLE)
    END AS long
FROM parts
