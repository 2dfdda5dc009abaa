SELECT id, plant_id, reading_date, CAST(DATE '2026-05-13' - reading_date AS INTEGER) AS days_late,
    EXISTS (SELECT 1 FROM dated_summaries s WHERE s.summary_date = reading_date AND s.plant_id = r.plant_id)
        AS plant_was_summarised
FROM (SELECT *, CAST(recording_taken AS DATE) AS reading_date FROM readings) r
WHERE reading_date IN (SELECT summary_date FROM dated_summaries)
