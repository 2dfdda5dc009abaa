SELECT id, r.plant_id, r.recording_taken, r.temperature, r.moisture, coalesce(verdict, 'ungrouped') AS verdict
FROM readings r LEFT JOIN judged_readings USING (id)
