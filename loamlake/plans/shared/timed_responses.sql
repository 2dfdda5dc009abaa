-- The usable answers with their times parsed, and whether each gives a reading.
WITH parsed AS (
    SELECT *,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?' AS shape,
        if(regexp_full_match(recording_taken, shape), try_cast(recording_taken[:19] AS TIMESTAMP), NULL) AS taken,
        if(regexp_full_match(last_watered, shape), try_cast(last_watered[:19] AS TIMESTAMP), NULL) AS watered
    FROM flat_responses
)
SELECT *,
    plant_id IS NOT NULL
        AND (recording_taken IS NULL OR taken IS NOT NULL)
        AND (last_watered IS NULL OR watered IS NOT NULL) AS gives_reading
FROM parsed
