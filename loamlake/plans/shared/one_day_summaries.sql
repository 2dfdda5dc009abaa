-- The summary of all readings of each plant, filed under the run date.
WITH first_test AS (
    SELECT *,
        coalesce(temperature BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1]), false) AS temperature_ok
    FROM readings
    JOIN (SELECT plant_id, quantile_cont(temperature, [0.25, 0.75]) AS q FROM readings GROUP BY ALL) USING (plant_id)
), second_test AS (
    SELECT *,
        temperature_ok
            AND coalesce(moisture BETWEEN m[1] - 1.5 * (m[2] - m[1]) AND m[2] + 1.5 * (m[2] - m[1]), false) AS kept
    FROM first_test
    JOIN (
        SELECT plant_id, quantile_cont(moisture, [0.25, 0.75]) AS m FROM first_test WHERE temperature_ok GROUP BY ALL
    ) USING (plant_id)
)
SELECT DATE '2026-05-13' AS summary_date, plant_id, common_name, scientific_name,
    round_even(avg(temperature) FILTER (kept) * 100, 0) / 100 AS avg_temperature,
    round_even(avg(moisture) FILTER (kept) * 100, 0) / 100 AS avg_moisture,
    count(*) FILTER (NOT temperature_ok) AS temperature_outliers,
    count(*) FILTER (temperature_ok AND NOT kept) AS moisture_outliers
FROM second_test JOIN plants USING (plant_id)
WHERE common_name IS NOT NULL AND scientific_name IS NOT NULL
GROUP BY ALL
HAVING bool_or(kept)
