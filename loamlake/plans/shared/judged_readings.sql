-- Each placed reading with the outcome of both fence tests.
WITH first_quartiles AS (
    SELECT *, quantile_cont(temperature, 0.25) OVER day AS t1, quantile_cont(temperature, 0.75) OVER day AS t3
    FROM placed_readings
    WINDOW day AS (PARTITION BY plant_id, reading_date)
), first_test AS (
    SELECT *, coalesce(temperature BETWEEN t1 - 1.5 * (t3 - t1) AND t3 + 1.5 * (t3 - t1), false) AS temperature_ok
    FROM first_quartiles
), second_quartiles AS (
    SELECT *,
        quantile_cont(moisture, 0.25) FILTER (temperature_ok) OVER day AS m1,
        quantile_cont(moisture, 0.75) FILTER (temperature_ok) OVER day AS m3
    FROM first_test
    WINDOW day AS (PARTITION BY plant_id, reading_date)
)
SELECT *,
    CASE
        WHEN NOT temperature_ok THEN 'temperature_outlier'
        WHEN moisture BETWEEN m1 - 1.5 * (m3 - m1) AND m3 + 1.5 * (m3 - m1) THEN 'kept'
        ELSE 'moisture_outlier'
    END AS verdict
FROM second_quartiles
