SELECT summary_date, avg(s.avg_temperature) AS avg_temperature, min(s.avg_temperature) AS min_temperature,
    max(s.avg_temperature) AS max_temperature, count(DISTINCT plant_id) AS plants_monitored
FROM trend_summaries s
GROUP BY summary_date
ORDER BY summary_date
