SELECT botanist_name, email, left(phone, 20) AS phone
FROM (SELECT DISTINCT botanist_name, email, phone FROM staged_readings)
