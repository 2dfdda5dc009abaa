WITH both_sources(plant_id, history_date, source, avg_moisture, avg_temperature) AS (
    SELECT plant_id, summary_date, 'archive', moisture, temperature FROM daily_values
    UNION ALL
    SELECT plant_id, reading_date, 'live', avg(moisture), avg(temperature) FROM placed_readings GROUP BY ALL
)
SELECT * FROM both_sources
WHERE history_date BETWEEN DATE '2026-05-07' AND DATE '2026-05-13'
QUALIFY row_number() OVER (PARTITION BY plant_id, history_date ORDER BY source = 'live') = 1
