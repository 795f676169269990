WITH early AS (
    SELECT * FROM typed_payloads
    WHERE issue_type IS NULL AND source_file_loaded_at < '2025-07-25 00:00:00+00'
),
openings AS (
    SELECT * FROM (SELECT DISTINCT user_id, event_ts FROM early)
    QUALIFY count(*) OVER (
        PARTITION BY user_id ORDER BY event_ts RANGE INTERVAL 30 MINUTES PRECEDING
    ) = 1
),
first_table AS (
    SELECT session_id, (min(event_ts), max(event_ts), coalesce(sum(duration), 0)) AS was
    FROM early
    ASOF JOIN (
        SELECT
            *,
            md5(user_id || '-' || rank() OVER (PARTITION BY user_id ORDER BY event_ts))
                AS session_id
        FROM openings
    ) USING (user_id, event_ts)
    GROUP BY ALL
)
SELECT
    s.*,
    CASE
        WHEN was IS NULL THEN 'insert'
        WHEN was = (session_start, session_end, session_duration) THEN 'same'
        ELSE 'update'
    END AS change_type
FROM int_user_sessions s LEFT JOIN first_table USING (session_id)
