SELECT response_id, poll_id, request_id, reason,
    CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN doc ->> '$.error' END AS error_text
FROM classified_responses
WHERE reason IS NOT NULL
