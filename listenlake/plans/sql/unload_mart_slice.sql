SELECT * FROM mart_user_session_metrics
WHERE last_session_date BETWEEN '2025-07-01' AND '2025-07-31'
