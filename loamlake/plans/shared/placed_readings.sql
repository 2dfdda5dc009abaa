-- The readings that have a plant and a time.
SELECT *, CAST(recording_taken AS DATE) AS reading_date
FROM readings
WHERE plant_id IS NOT NULL AND recording_taken IS NOT NULL
