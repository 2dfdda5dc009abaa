-- The summary rows of the newest 30 archived days.
SELECT * FROM dated_summaries
WHERE summary_date >= DATE '2026-01-28'
QUALIFY dense_rank() OVER (ORDER BY summary_date DESC) <= 30
