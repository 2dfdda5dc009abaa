WITH arrivals AS (
    SELECT 1 AS feed, staged_id AS source_id, plant_id, common_name,
        if(len(scientific_name) = 0, '', scientific_name[1]) AS scientific_name,
        taken, temperature, moisture, times_ok AS gives_reading
    FROM timed_staged
    UNION ALL
    SELECT 2, response_id, plant_id, common_name, scientific_name, taken, temperature, moisture, gives_reading
    FROM timed_responses SEMI JOIN swept_responses USING (response_id)
), all_plants AS (
    SELECT plant_id, common_name, scientific_name FROM plants
    UNION ALL
    SELECT plant_id, common_name, scientific_name
    FROM arrivals ANTI JOIN plants USING (plant_id)
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY feed, source_id) = 1
), all_readings AS (
    SELECT CAST(recording_taken AS DATE) AS summary_date, plant_id, temperature, moisture FROM readings
    UNION ALL
    SELECT CAST(taken AS DATE), plant_id, temperature, if(isnan(moisture), NULL, moisture) FROM arrivals WHERE gives_reading
), first_test AS (
    SELECT *, quantile_cont(if(isnan(temperature), NULL, temperature), [0.25, 0.75]) OVER day AS t,
        coalesce(temperature BETWEEN t[1] - 1.5 * (t[2] - t[1]) AND t[2] + 1.5 * (t[2] - t[1]), false) AS temperature_ok
    FROM all_readings ANTI JOIN dated_summaries USING (summary_date)
    WHERE summary_date < DATE '2026-05-14'
    WINDOW day AS (PARTITION BY plant_id, summary_date)
), second_test AS (
    SELECT *, quantile_cont(moisture, [0.25, 0.75]) FILTER (temperature_ok) OVER day AS m,
        temperature_ok
            AND coalesce(moisture BETWEEN m[1] - 1.5 * (m[2] - m[1]) AND m[2] + 1.5 * (m[2] - m[1]), false) AS kept
    FROM first_test
    WINDOW day AS (PARTITION BY plant_id, summary_date)
), still_live AS (
    SELECT plant_id, count(*) FILTER (summary_date IS NULL OR summary_date >= DATE '2026-05-14') AS live_readings
    FROM all_readings
    GROUP BY ALL
)
SELECT summary_date, plant_id, common_name, scientific_name,
    round_even(avg(temperature) FILTER (kept) * 100, 0) / 100 AS avg_temperature,
    round_even(avg(moisture) FILTER (kept) * 100, 0) / 100 AS avg_moisture,
    count(*) FILTER (NOT temperature_ok) AS temperature_outliers,
    count(*) FILTER (temperature_ok AND NOT kept) AS moisture_outliers,
    live_readings
FROM second_test JOIN all_plants USING (plant_id) JOIN still_live USING (plant_id)
WHERE common_name IS NOT NULL AND scientific_name IS NOT NULL
GROUP BY ALL
HAVING bool_or(kept)
