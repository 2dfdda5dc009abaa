WITH dates AS (
    SELECT CAST(recording_taken AS DATE) AS reading_date, count(*) AS rows_before FROM readings GROUP BY ALL
), fates AS (
    SELECT *,
        CASE
            WHEN reading_date IS NULL OR reading_date >= DATE '2026-05-13' THEN 'kept'
            WHEN reading_date IN (SELECT summary_date FROM dated_summaries) THEN 'late'
            ELSE 'archived'
        END AS fate
    FROM dates
)
SELECT reading_date, fate, rows_before,
    if(fate = 'kept', rows_before, 0) AS rows_left,
    if(fate = 'late', rows_before, 0) AS rows_late,
    (SELECT count(*) FROM plant_day_summaries WHERE summary_date = reading_date AND fate = 'archived') AS summary_rows
FROM fates
