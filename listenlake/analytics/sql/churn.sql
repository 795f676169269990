SELECT
    user_id, count(*) AS sessions, max(session_end)::DATE AS last_session_date,
    greatest(DATE '2025-08-01' - last_session_date, 0)::INT AS days_inactive,
    days_inactive > 30 AS churned
FROM int_user_sessions
WHERE session_start < '2025-08-01'
GROUP BY user_id
