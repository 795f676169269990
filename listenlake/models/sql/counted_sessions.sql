SELECT
    session_id, user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    coalesce(sum(duration), 0)::BIGINT AS session_duration, count(*) AS events
FROM events_in_sessions
GROUP BY ALL
