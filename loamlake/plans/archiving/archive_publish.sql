WITH writes AS (
    SELECT *, 1 AS turn FROM dated_summaries
    UNION ALL BY NAME SELECT *, 2 AS turn FROM one_day_summaries
    UNION ALL BY NAME SELECT *, 3 AS turn FROM filed_summaries
)
SELECT replace(CAST(summary_date AS VARCHAR), '-', '/') || '/summary.csv' AS file_path, summary_date, plant_id,
    coalesce(common_name, '') AS common_name, coalesce(scientific_name, '') AS scientific_name,
    avg_temperature, avg_moisture, temperature_outliers, moisture_outliers
FROM writes
QUALIFY turn = max(turn) OVER (PARTITION BY summary_date)
