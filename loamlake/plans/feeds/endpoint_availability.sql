WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY polled_at DESC, response_id DESC) - 1 AS newer
    FROM classified_responses
)
SELECT request_id,
    count(*) AS requests,
    count(*) FILTER (reason IS NULL) AS hits,
    hits / requests AS hit_share,
    max(polled_at) FILTER (reason IS NULL) AS last_hit_at,
    coalesce(min(newer) FILTER (reason IS NULL), requests) AS trailing_misses
FROM aged
GROUP BY request_id
