SELECT
    user_id, ln(max(session_number)) AS log_sessions,
    ln(count(*) / max(session_number)) AS log_events_per_session,
    avg((event_type = 'complete')::INT) AS complete_share,
    avg((event_type = 'seek')::INT) AS seek_share
FROM events_in_sessions
GROUP BY ALL
