SELECT *
FROM (SELECT event_id, event_ts, user_id, episode_id, event_type, duration FROM distinct_events)
    AS shown ("Event ID", "Event Timestamp", "User ID", "Episode ID", "Event Type", "Duration")
