SELECT * EXCLUDE (duration)
FROM distinct_events JOIN first_loaded_copies USING (event_id)
WHERE year(event_ts) < 2024
