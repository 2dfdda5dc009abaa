WITH archived AS (
    SELECT summary_date, plant_id, avg(avg_temperature) AS archived_temperature, avg(avg_moisture) AS archived_moisture
    FROM dated_summaries
    GROUP BY ALL
), entries AS (
    SELECT *
    FROM (FROM summary_ledger QUALIFY ledger_id = max(ledger_id) OVER (PARTITION BY plant_id, summary_date))
    WHERE kept_readings >= 1 AND temperature_low + temperature_high + moisture_low + moisture_high IS NOT NULL
), late AS (
    SELECT *,
        coalesce(
            temperature BETWEEN temperature_low AND temperature_high AND moisture BETWEEN moisture_low AND moisture_high,
            false
        ) AS accepted
    FROM (SELECT *, reading_date AS summary_date FROM placed_readings)
    JOIN archived USING (summary_date, plant_id)
    LEFT JOIN entries USING (summary_date, plant_id)
)
SELECT summary_date, plant_id, count(*) AS late_count,
    if(kept_readings IS NULL, NULL, count(*) FILTER (accepted)) AS accepted_count,
    archived_temperature,
    (archived_temperature * kept_readings + sum(if(accepted, temperature, 0))) / (kept_readings + accepted_count)
        AS revised_temperature,
    archived_moisture,
    (archived_moisture * kept_readings + sum(if(accepted, moisture, 0))) / (kept_readings + accepted_count)
        AS revised_moisture
FROM late
GROUP BY summary_date, plant_id, kept_readings, archived_temperature, archived_moisture
