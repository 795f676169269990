SELECT * FROM distinct_events WHERE user_id = 'user_1000043'
