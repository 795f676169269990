SELECT DISTINCT ON (event_id) * FROM stg_user_events
ORDER BY event_id, duration DESC NULLS LAST, user_id
