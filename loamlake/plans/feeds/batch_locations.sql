SELECT DISTINCT city,
    CASE WHEN regexp_full_match(lat, '[+-]?\d+(\.\d+)?') THEN CAST(lat AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(long, '[+-]?\d+(\.\d+)?') THEN CAST(long AS DOUBLE) END AS long,
    country
FROM staged_readings
