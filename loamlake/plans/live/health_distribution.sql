SELECT CASE WHEN moisture < 20 THEN 'Critical' WHEN moisture < 40 THEN 'Warning' ELSE 'Healthy' END AS health_status,
    count(*) AS reading_count,
    count(*) / sum(count(*)) OVER () AS share
FROM newest_readings
GROUP BY health_status
ORDER BY reading_count DESC
