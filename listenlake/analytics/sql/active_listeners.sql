WITH active AS (
    SELECT DISTINCT
        user_id, event_ts::DATE AS active_on,
        min(event_ts::DATE) OVER (PARTITION BY user_id) AS first_on
    FROM stg_user_events
)
SELECT
    activity_date,
    count(DISTINCT user_id) FILTER (active_on = activity_date) AS active_1d,
    count(DISTINCT user_id) FILTER (active_on > activity_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d,
    count(DISTINCT user_id) FILTER (first_on = activity_date) AS new_listeners,
    active_1d / active_30d AS stickiness
FROM (SELECT DISTINCT active_on AS activity_date FROM active)
JOIN active ON active_on BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
