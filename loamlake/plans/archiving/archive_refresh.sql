WITH merged AS (
    SELECT *, if(summary_date IN (SELECT summary_date FROM dated_summaries), 'replaced', 'added') AS action
    FROM filed_summaries
    UNION ALL BY NAME
    SELECT *, 'untouched' AS action FROM dated_summaries ANTI JOIN filed_summaries USING (summary_date)
)
SELECT summary_date, action, count(*) AS row_count, count(DISTINCT plant_id) AS plant_count,
    avg(avg_moisture) AS avg_moisture,
    CAST(coalesce(sum(temperature_outliers), 0) + coalesce(sum(moisture_outliers), 0) AS BIGINT) AS total_outliers
FROM merged
GROUP BY ALL
