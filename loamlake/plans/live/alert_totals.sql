SELECT count(*) FILTER (moisture < 20) AS critical_count,
    count(*) FILTER (moisture >= 20 AND moisture < 40) AS warning_count,
    critical_count + warning_count = 0 AS all_clear,
    (
        SELECT count(*) FROM archive_summaries
        WHERE avg_moisture < 20 AND partition_0 = '2026' AND partition_1 = '05' AND partition_2 = '10'
    ) AS archived_critical_count
FROM newest_readings
