WITH sizes(table_name, rows_before, rows_added) AS (
    SELECT 'countries', (SELECT count(*) FROM countries), count(*)
    FROM (SELECT country FROM staged_readings EXCEPT SELECT country FROM countries)
    UNION ALL
    SELECT 'locations', (SELECT count(*) FROM locations), count(*)
    FROM (SELECT city FROM staged_readings EXCEPT SELECT city FROM locations)
    UNION ALL
    SELECT 'plants', (SELECT count(*) FROM plants), count(plant_id)
    FROM (SELECT plant_id FROM staged_readings EXCEPT SELECT plant_id FROM plants)
    UNION ALL
    SELECT 'botanists', (SELECT count(*) FROM botanists), count(*)
    FROM (SELECT botanist_name FROM staged_readings EXCEPT SELECT botanist_name FROM botanists)
    UNION ALL
    SELECT 'readings', (SELECT count(*) FROM readings), count(plant_id) FROM timed_staged WHERE times_ok
)
SELECT *, rows_before + rows_added AS rows_after, rows_before + rows_added AS distinct_ids FROM sizes
