-- One row per plant and archived day.
SELECT plant_id, summary_date,
    if(min(avg_moisture) = max(avg_moisture), min(avg_moisture), avg(avg_moisture)) AS moisture,
    if(min(avg_temperature) = max(avg_temperature), min(avg_temperature), avg(avg_temperature)) AS temperature,
    count(*) AS n
FROM dated_summaries
WHERE plant_id IS NOT NULL
GROUP BY ALL
