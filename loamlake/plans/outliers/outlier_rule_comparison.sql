WITH measured AS (
    SELECT * FROM placed_readings UNPIVOT (value FOR measure IN (temperature, moisture))
), described AS (
    SELECT reading_date, plant_id, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        avg(value) AS mean, stddev_samp(value) AS deviation, count(DISTINCT value) AS different
    FROM measured
    GROUP BY ALL
), ruled AS (
    SELECT reading_date, measure,
        value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) AS by_fence,
        different > 1 AND abs(value - mean) > 3 * deviation AS by_sigma
    FROM measured JOIN described USING (reading_date, plant_id, measure)
)
SELECT reading_date, measure, count(*) AS value_count,
    count(*) FILTER (by_fence AND by_sigma) AS both_rules,
    count(*) FILTER (by_fence AND NOT by_sigma) AS fence_only,
    count(*) FILTER (by_sigma AND NOT by_fence) AS sigma_only,
    count(*) FILTER (NOT by_fence AND NOT by_sigma) AS neither_rule
FROM ruled
GROUP BY ALL
