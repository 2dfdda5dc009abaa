SELECT * FROM plant_day_summaries
