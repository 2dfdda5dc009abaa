SELECT coalesce(s.scientific_name, '') AS scientific_name,
    CAST(date_trunc('month', summary_date) AS DATE) AS month_start,
    count(DISTINCT plant_id) AS plant_count, count(*) AS summary_rows,
    avg(s.avg_moisture) AS avg_moisture, avg(s.avg_temperature) AS avg_temperature,
    count(*) FILTER (s.avg_moisture < 20) / nullif(count(s.avg_moisture), 0) AS critical_share
FROM dated_summaries s
GROUP BY ALL
