WITH points AS (
    SELECT plant_id, epoch(recording_taken - last_watered) / 3600 AS x, moisture AS y
    FROM placed_readings
    WHERE moisture BETWEEN 0 AND 100 AND recording_taken >= last_watered
)
SELECT plant_id, count(*) AS point_count, regr_slope(y, x) AS slope_per_hour, regr_intercept(y, x) AS intercept,
    corr(y, x) ** 2 AS r_squared,
    CASE WHEN slope_per_hour < 0 AND intercept > 20 THEN (20 - intercept) / slope_per_hour END AS hours_to_critical
FROM points
GROUP BY plant_id
HAVING count(*) >= 10 AND count(DISTINCT x) >= 2 AND count(DISTINCT y) >= 2
