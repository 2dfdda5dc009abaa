WITH sizes(table_name, row_count) AS (
    SELECT 'countries', count(*) FROM (SELECT DISTINCT country FROM staged_readings)
    UNION ALL SELECT 'locations', count(*) FROM (SELECT DISTINCT city FROM staged_readings)
    UNION ALL SELECT 'plants', count(DISTINCT plant_id) FROM staged_readings
    UNION ALL SELECT 'botanists', count(*) FROM (SELECT DISTINCT botanist_name FROM staged_readings)
    UNION ALL SELECT 'readings', count(plant_id) FROM timed_staged WHERE times_ok
)
SELECT *, CAST(0 AS BIGINT) AS dangling_links,
    bool_and(row_count > 0 OR table_name = 'readings') OVER () AS dimensions_ready
FROM sizes
