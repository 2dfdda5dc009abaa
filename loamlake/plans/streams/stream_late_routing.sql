SELECT id, plant_id, CAST(recording_taken AS DATE) AS reading_date,
    CASE
        WHEN recording_taken IS NULL THEN 'undated'
        WHEN CAST(recording_taken AS DATE) IN (SELECT summary_date FROM dated_summaries) THEN 'late'
        ELSE 'live'
    END AS route
FROM readings
