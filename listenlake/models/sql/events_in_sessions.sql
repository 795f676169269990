-- A time opens a session if its listener has no event in the 30 minutes before it.
WITH moments AS (
    SELECT
        user_id, event_ts,
        max(event_ts) OVER (
            PARTITION BY user_id ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS previous_ts,
        count(*) OVER (
            PARTITION BY user_id ORDER BY event_ts RANGE INTERVAL 30 MINUTES PRECEDING
        ) = 1 AS at_session_start
    FROM (SELECT DISTINCT user_id, event_ts FROM stg_user_events)
),
openings AS (
    SELECT user_id, event_ts, rank() OVER (PARTITION BY user_id ORDER BY event_ts) AS session_number
    FROM moments
    WHERE at_session_start
)
SELECT *, md5(user_id || '-' || session_number) AS session_id
FROM stg_user_events
JOIN moments USING (user_id, event_ts)
ASOF JOIN openings USING (user_id, event_ts)
