WITH days AS (
    SELECT measure, avg(value) AS mean, min(value) AS low, max(value) AS high
    FROM trend_summaries UNPIVOT (value FOR measure IN (avg_moisture AS moisture, avg_temperature AS temperature))
    GROUP BY measure, summary_date
)
SELECT measure, avg(mean) AS period_mean, min(low) AS period_min, max(high) AS period_max, count(mean) AS days_counted
FROM (VALUES ('moisture'), ('temperature')) AS measures(measure) LEFT JOIN days USING (measure)
GROUP BY measure
