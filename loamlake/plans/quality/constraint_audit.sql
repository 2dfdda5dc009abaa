WITH checked(table_name, column_name, kind, rows_checked, violating_rows) AS (
    SELECT 'countries', 'country_id', 'primary_key', count(*), count(*) FILTER (country_id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY country_id) AS copies FROM countries)
    UNION ALL
    SELECT 'locations', 'location_id', 'primary_key', count(*), count(*) FILTER (location_id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY location_id) AS copies FROM locations)
    UNION ALL
    SELECT 'plants', 'plant_id', 'primary_key', count(*), count(*) FILTER (plant_id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY plant_id) AS copies FROM plants)
    UNION ALL
    SELECT 'botanists', 'botanist_id', 'primary_key', count(*), count(*) FILTER (botanist_id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY botanist_id) AS copies FROM botanists)
    UNION ALL
    SELECT 'readings', 'id', 'primary_key', count(*), count(*) FILTER (id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM readings)
    UNION ALL
    SELECT 'locations', 'country_id', 'foreign_key', (SELECT count(*) FROM locations), count(country_id)
    FROM locations ANTI JOIN countries USING (country_id)
    UNION ALL
    SELECT 'plants', 'location_id', 'foreign_key', (SELECT count(*) FROM plants), count(location_id)
    FROM plants ANTI JOIN locations USING (location_id)
    UNION ALL
    SELECT 'readings', 'plant_id', 'foreign_key', (SELECT count(*) FROM readings), count(plant_id)
    FROM readings ANTI JOIN plants USING (plant_id)
    UNION ALL
    SELECT 'readings', 'botanist_id', 'foreign_key', (SELECT count(*) FROM readings), count(botanist_id)
    FROM readings ANTI JOIN botanists USING (botanist_id)
    UNION ALL
    SELECT 'countries', 'country', 'max_length', count(*), count(*) FILTER (length(country) > 255) FROM countries
    UNION ALL
    SELECT 'locations', 'city', 'max_length', count(*), count(*) FILTER (length(city) > 255) FROM locations
    UNION ALL
    SELECT 'plants', 'scientific_name', 'max_length', count(*), count(*) FILTER (length(scientific_name) > 255)
    FROM plants
    UNION ALL
    SELECT 'plants', 'common_name', 'max_length', count(*), count(*) FILTER (length(common_name) > 255) FROM plants
    UNION ALL
    SELECT 'botanists', 'botanist_name', 'max_length', count(*), count(*) FILTER (length(botanist_name) > 255)
    FROM botanists
    UNION ALL
    SELECT 'botanists', 'email', 'max_length', count(*), count(*) FILTER (length(email) > 255) FROM botanists
    UNION ALL
    SELECT 'botanists', 'phone', 'max_length', count(*), count(*) FILTER (length(phone) > 20) FROM botanists
)
SELECT * FROM checked
