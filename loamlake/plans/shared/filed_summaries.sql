-- The good lines of the dated summary files.
WITH shapes AS (
    SELECT '("(?:[^"]|"")*"|[^",]*)' AS name,
        '((?:[+-]?\d+)?|"(?:[+-]?\d+)?")' AS whole,
        '((?:[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)?|"(?:[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)?")' AS number
), dated AS (
    SELECT try_cast(replace(file_path[:10], '/', '-') AS DATE) AS summary_date, line
    FROM archive_lines
    WHERE regexp_full_match(file_path, '\d{4}/\d\d/\d\d/summary\.csv')
        AND regexp_full_match(
            line, (SELECT concat_ws(',', whole, name, name, number, number, whole, whole) FROM shapes)
        )
), split AS (
    SELECT summary_date,
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM dated
    WHERE summary_date IS NOT NULL
)
SELECT summary_date,
    try_cast(fields[1] AS BIGINT) AS plant_id,
    fields[2] AS common_name,
    fields[3] AS scientific_name,
    try_cast(fields[4] AS DOUBLE) AS avg_temperature,
    try_cast(fields[5] AS DOUBLE) AS avg_moisture,
    try_cast(fields[6] AS BIGINT) AS temperature_outliers,
    try_cast(fields[7] AS BIGINT) AS moisture_outliers
FROM split
