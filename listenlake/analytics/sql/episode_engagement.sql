SELECT
    episode_id, user_id, count(DISTINCT event_id) FILTER (event_type = 'play') AS plays,
    min(event_ts) FILTER (event_type = 'play') AS first_play_ts,
    min(event_ts) FILTER (event_type = 'complete') AS first_complete_ts,
    bool_or(event_type = 'complete')::INT AS completed
FROM stg_user_events
GROUP BY ALL
HAVING plays > 0
