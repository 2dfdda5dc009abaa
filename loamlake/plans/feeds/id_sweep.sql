SELECT * FROM swept_responses
