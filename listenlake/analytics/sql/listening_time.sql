SELECT
    user_id, session_start::DATE AS session_date, count(*) AS sessions,
    sum(session_duration)::BIGINT AS listening_seconds
FROM int_user_sessions
GROUP BY ALL
