WITH outcomes AS (
    SELECT *,
        (SELECT min(botanist_id) FROM botanists b WHERE b.botanist_name IS NOT DISTINCT FROM s.botanist_name)
            AS resolved,
        CASE
            WHEN plant_id IS NULL THEN 'no_plant_id'
            WHEN NOT EXISTS (SELECT 1 FROM botanists b WHERE b.botanist_name IS NOT DISTINCT FROM s.botanist_name)
            THEN 'unknown_botanist'
            WHEN NOT times_ok THEN 'bad_time'
            ELSE 'loaded'
        END AS outcome
    FROM timed_staged s
)
SELECT staged_id, outcome, plant_id, resolved AS botanist_id, taken AS recording_taken, watered AS last_watered,
    if(isnan(moisture), NULL, moisture) AS moisture, if(isnan(temperature), NULL, temperature) AS temperature
FROM outcomes
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT staged_id, outcome FROM outcomes WHERE outcome <> 'loaded'
