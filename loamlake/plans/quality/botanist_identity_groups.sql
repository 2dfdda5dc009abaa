WITH RECURSIVE contacts AS (
    SELECT botanist_id,
        'email ' || nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
            AS contact
    FROM botanists
    UNION ALL
    SELECT botanist_id, 'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM botanists
), reached(botanist_id, other_id) AS (
    SELECT botanist_id, botanist_id FROM botanists
    UNION
    SELECT reached.botanist_id, theirs.botanist_id
    FROM reached
    JOIN contacts mine ON mine.botanist_id = reached.other_id
    JOIN contacts theirs ON theirs.contact = mine.contact
)
SELECT botanist_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY botanist_id
