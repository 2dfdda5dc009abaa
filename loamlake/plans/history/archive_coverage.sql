WITH calendar AS (
    SELECT DATE '2026-01-28' + CAST(range AS INTEGER) AS day FROM range(DATE '2026-05-13' - DATE '2026-01-28')
), spans AS (
    SELECT plant_id, min(summary_date) AS first_day, max(summary_date) AS last_day FROM daily_values GROUP BY plant_id
), missing AS (
    SELECT day, count(*) AS plants
    FROM calendar
    JOIN spans ON day > first_day AND day < last_day
    ANTI JOIN daily_values d ON d.plant_id = spans.plant_id AND d.summary_date = day
    GROUP BY day
)
SELECT day AS summary_date, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, count(plant_id) AS plant_count,
    count(*) FILTER (n > 1) AS doubled_plants, coalesce(any_value(missing.plants), 0) AS missing_plants
FROM calendar LEFT JOIN missing USING (day) LEFT JOIN daily_values d ON d.summary_date = day
GROUP BY day
