SELECT today.plant_id, today.summary_date, avg(past.moisture) AS moisture_7d, avg(past.temperature) AS temperature_7d,
    count(*) AS days_in_window
FROM daily_values today
JOIN daily_values past ON past.plant_id = today.plant_id AND today.summary_date - past.summary_date BETWEEN 0 AND 6
GROUP BY ALL
