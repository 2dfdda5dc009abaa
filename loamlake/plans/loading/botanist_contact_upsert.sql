WITH newest AS (
    SELECT botanist_name,
        arg_max(email, staged_id) FILTER (email IS NOT NULL) AS email,
        left(arg_max(phone, staged_id) FILTER (phone IS NOT NULL), 20) AS phone
    FROM staged_readings
    WHERE botanist_name IS NOT NULL
    GROUP BY botanist_name
)
SELECT stored.botanist_id AS stored_id, botanist_name,
    coalesce(newest.email, stored.email) AS email,
    coalesce(newest.phone, stored.phone) AS phone,
    CASE
        WHEN stored.botanist_id IS NULL THEN 'inserted'
        WHEN coalesce(newest.email, stored.email) IS DISTINCT FROM stored.email THEN 'updated'
        WHEN coalesce(newest.phone, stored.phone) IS DISTINCT FROM stored.phone THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM botanists stored FULL JOIN newest USING (botanist_name)
