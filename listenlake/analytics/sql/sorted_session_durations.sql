SELECT
    date_trunc('month', session_start)::DATE AS "month", country,
    list(session_duration ORDER BY session_duration) AS durations
FROM int_user_sessions LEFT JOIN chosen_users USING (user_id)
GROUP BY ALL
