SELECT plant_id, if(len(scientific_name) = 0, '', scientific_name[1]) AS scientific_name, common_name,
    (SELECT min(location_id) FROM locations WHERE locations.city IS NOT DISTINCT FROM staged.city) AS location_id
FROM staged_readings staged ANTI JOIN plants USING (plant_id)
WHERE plant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY staged_id) = 1
