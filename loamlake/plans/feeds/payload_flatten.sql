SELECT * EXCLUDE (polled_at) FROM flat_responses
