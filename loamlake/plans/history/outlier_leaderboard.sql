WITH totals AS (
    SELECT plant_id, common_name, scientific_name,
        CAST(sum(temperature_outliers) AS BIGINT) AS total_temp_outliers,
        CAST(sum(moisture_outliers) AS BIGINT) AS total_moisture_outliers,
        count(*) AS days_recorded
    FROM dated_summaries
    GROUP BY ALL
)
SELECT CAST(row_number() OVER ranking AS INTEGER) AS position, *
FROM totals
WHERE total_temp_outliers > 0 OR total_moisture_outliers > 0
WINDOW ranking AS (
    ORDER BY total_temp_outliers + total_moisture_outliers DESC NULLS LAST,
        plant_id NULLS LAST, common_name NULLS LAST, scientific_name NULLS LAST
)
QUALIFY position <= 20
