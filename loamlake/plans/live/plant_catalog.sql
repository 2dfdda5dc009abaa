SELECT plant_id, common_name, scientific_name, city, country, lat, long
FROM plants LEFT JOIN locations USING (location_id) LEFT JOIN countries USING (country_id)
ORDER BY plant_id
