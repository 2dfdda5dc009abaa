-- Every answer with its JSON object, if it is one, and the reason to reject it.
WITH valid AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM api_responses
)
SELECT *,
    CASE
        WHEN body IS NULL OR body = '' THEN 'no_body'
        WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'unparsable'
        WHEN len(json_keys(doc)) = 0 THEN 'empty_object'
        WHEN list_contains(json_keys(doc), 'error') THEN 'error_payload'
    END AS reason
FROM valid
