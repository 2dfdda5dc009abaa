WITH critical AS (
    SELECT *, summary_date - CAST(dense_rank() OVER (PARTITION BY plant_id ORDER BY summary_date) AS INTEGER) AS streak
    FROM dated_summaries
    WHERE plant_id IS NOT NULL AND avg_moisture < 20
)
SELECT plant_id, min(summary_date) AS first_date, max(summary_date) AS last_date,
    count(DISTINCT summary_date) AS streak_days, min(avg_moisture) AS lowest_moisture
FROM critical
GROUP BY plant_id, streak
