WITH current_readings AS (
    SELECT * FROM newest_readings QUALIFY reading_id = max(reading_id) OVER (PARTITION BY plant_id)
)
SELECT b.botanist_id, botanist_name,
    count(plant_id) AS current_plants,
    count(*) FILTER (moisture < 20) AS critical_plants,
    count(*) FILTER (moisture >= 20 AND moisture < 40) AS warning_plants,
    (
        SELECT count(*) FROM readings r
        WHERE r.botanist_id = b.botanist_id AND CAST(r.recording_taken AS DATE) = DATE '2026-05-13'
    ) AS readings_today
FROM botanists b LEFT JOIN current_readings USING (botanist_id)
GROUP BY b.botanist_id, botanist_name
