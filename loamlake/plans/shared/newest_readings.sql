-- Each listed plant's readings at its greatest time.
SELECT r.id AS reading_id, r.* EXCLUDE (id), p.common_name, p.scientific_name, p.location_id
FROM readings r JOIN plants p USING (plant_id)
WHERE r.recording_taken = (SELECT max(recording_taken) FROM readings other WHERE other.plant_id = r.plant_id)
