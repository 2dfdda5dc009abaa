WITH RECURSIVE peeled(reading_date, plant_id, rounds, size, kept) AS (
    SELECT reading_date, plant_id, 0, count(*), list(temperature)
    FROM placed_readings
    WHERE temperature IS NOT NULL
    GROUP BY reading_date, plant_id
    UNION ALL
    SELECT reading_date, plant_id, rounds + 1, size, inside
    FROM (
        SELECT *, [v FOR v IN kept IF v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS inside
        FROM (
            SELECT *,
                list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                list_aggregate(kept, 'quantile_cont', 0.75) AS q3
            FROM peeled
        )
    )
    WHERE len(inside) < len(kept)
)
SELECT reading_date, plant_id, rounds, size - len(kept) AS removed_count, len(kept) AS kept_count,
    list_min(kept) AS min_temperature, list_max(kept) AS max_temperature, list_avg(kept) AS avg_temperature
FROM peeled
QUALIFY rounds = max(rounds) OVER (PARTITION BY reading_date, plant_id)
