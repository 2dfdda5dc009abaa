SELECT *
FROM plant_day_summaries ANTI JOIN dated_summaries USING (summary_date)
WHERE summary_date < DATE '2026-05-13'
