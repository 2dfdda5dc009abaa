SELECT summary_date, avg(s.avg_moisture) AS avg_moisture, min(s.avg_moisture) AS min_moisture,
    max(s.avg_moisture) AS max_moisture, count(DISTINCT plant_id) AS plants_monitored
FROM trend_summaries s
GROUP BY summary_date
ORDER BY summary_date
