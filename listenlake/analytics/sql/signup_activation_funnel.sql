WITH early AS (
    SELECT user_id, event_type, event_ts
    FROM stg_user_events JOIN chosen_users USING (user_id)
    WHERE event_ts::DATE BETWEEN signup_date AND signup_date + 29
),
players AS (
    SELECT user_id, min(event_ts) AS played_at FROM early WHERE event_type = 'play' GROUP BY ALL
),
completers AS (
    SELECT user_id, min(event_ts) AS completed_at
    FROM early JOIN players USING (user_id)
    WHERE event_type = 'complete' AND event_ts >= played_at
    GROUP BY ALL
),
returners AS (
    SELECT user_id, min(event_ts) AS returned_at
    FROM early JOIN completers USING (user_id)
    WHERE event_type = 'play' AND event_ts::DATE > completed_at::DATE
    GROUP BY ALL
)
SELECT
    date_trunc('month', signup_date)::DATE AS signup_month, country, count(*) AS signups,
    count(played_at) AS played, count(completed_at) AS completed, count(returned_at) AS returned
FROM chosen_users
LEFT JOIN players USING (user_id)
LEFT JOIN completers USING (user_id)
LEFT JOIN returners USING (user_id)
WHERE signup_date IS NOT NULL
GROUP BY ALL
