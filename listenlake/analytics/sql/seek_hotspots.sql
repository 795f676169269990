SELECT
    episode_id,
    row_number() OVER (PARTITION BY episode_id ORDER BY listeners DESC, "minute")::INT AS rank,
    "minute", listeners, seeks
FROM (
    SELECT
        episode_id, seek_to // 60 AS "minute", count(DISTINCT user_id) AS listeners,
        count(DISTINCT event_id) AS seeks
    FROM extend_events
    WHERE event_type = 'seek' AND seek_to >= 0
    GROUP BY ALL
)
QUALIFY rank <= 3
