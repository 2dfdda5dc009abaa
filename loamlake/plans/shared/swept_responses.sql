-- The hits that each poll makes before 50 consecutive misses.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY request_id, response_id) AS turn
    FROM classified_responses
), hits AS (
    SELECT *, turn - lag(turn, 1, 0) OVER (PARTITION BY poll_id ORDER BY turn) - 1 AS misses_before
    FROM numbered
    WHERE reason IS NULL
)
SELECT response_id, poll_id, request_id, misses_before
FROM hits
QUALIFY max(misses_before) OVER (PARTITION BY poll_id ORDER BY turn) < 50
