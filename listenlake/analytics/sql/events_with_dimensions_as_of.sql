SELECT
    event_id, event_ts, f.user_id, f.episode_id, country, u.valid_from AS user_valid_from,
    podcast_id, title, duration_seconds, e.valid_from AS episode_valid_from
FROM distinct_events f
ASOF LEFT JOIN users_history_snapshot u ON u.user_id = f.user_id AND event_ts >= u.valid_from
ASOF LEFT JOIN episodes_history_snapshot e
    ON e.episode_id = f.episode_id AND event_ts >= e.valid_from
