SELECT DISTINCT plant_id, if(len(scientific_name) = 0, '', scientific_name[1]) AS scientific_name, common_name, city
FROM staged_readings
