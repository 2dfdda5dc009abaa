SELECT DISTINCT country FROM staged_readings
