SELECT user_id, NOT bool_or(event_ts::DATE BETWEEN '2025-07-01' AND '2025-07-30') AS churned
FROM stg_user_events
GROUP BY ALL
HAVING bool_or(event_ts::DATE BETWEEN '2025-06-01' AND '2025-06-30')
