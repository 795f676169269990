SELECT
    user_id,
    coalesce(sum(duration), 0) / max(session_number) AS avg_session_duration,
    max(session_number) AS sessions,
    min(event_ts)::DATE AS first_session_date,
    max(event_ts)::DATE AS last_session_date
FROM events_in_sessions
GROUP BY ALL
