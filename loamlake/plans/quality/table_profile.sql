WITH sizes(table_name, row_count, column_count) AS (
    SELECT 'countries', count(*), 2 FROM countries
    UNION ALL SELECT 'locations', count(*), 5 FROM locations
    UNION ALL SELECT 'plants', count(*), 4 FROM plants
    UNION ALL SELECT 'botanists', count(*), 4 FROM botanists
    UNION ALL SELECT 'readings', count(*), 7 FROM readings
)
SELECT *, bool_and(row_count > 0 OR table_name = 'readings') OVER () AS dimensions_ready FROM sizes
