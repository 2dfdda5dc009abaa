SELECT * FROM one_day_summaries
