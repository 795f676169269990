WITH cohorts AS (
    SELECT
        user_id, first_session_date AS cohort_date,
        count(*) OVER (PARTITION BY first_session_date) AS cohort_size
    FROM mart_user_session_metrics
)
SELECT
    cohort_date, (session_start::DATE - cohort_date)::INT AS days_later, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM int_user_sessions JOIN cohorts USING (user_id)
GROUP BY 1, 2, 3
