SELECT readings.*, scientific_name, common_name, plants.location_id, city, locations.country_id, lat, long, country,
    botanist_name, email, phone
FROM readings
LEFT JOIN plants USING (plant_id)
LEFT JOIN locations USING (location_id)
LEFT JOIN countries USING (country_id)
LEFT JOIN botanists USING (botanist_id)
