WITH variants AS (
    SELECT *, unnest([5, 15, 30, 60]) AS gap_minutes
    FROM (
        SELECT 'staged' AS source, * FROM stg_user_events
        UNION ALL SELECT 'deduplicated', * FROM distinct_events
    )
),
openings AS (
    SELECT *, event_ts AS session_start
    FROM (SELECT DISTINCT source, gap_minutes, user_id, event_ts FROM variants)
    QUALIFY count(*) OVER (
        PARTITION BY source, gap_minutes, user_id ORDER BY event_ts
        RANGE to_minutes(gap_minutes) PRECEDING
    ) = 1
),
cut AS (
    SELECT
        source, gap_minutes, count(*) AS events, coalesce(sum(duration), 0) AS duration,
        (epoch_us(max(event_ts)) - epoch_us(session_start)) / 1e6 AS span
    FROM variants ASOF JOIN openings USING (source, gap_minutes, user_id, event_ts)
    GROUP BY source, gap_minutes, user_id, session_start
)
SELECT
    source, gap_minutes, count(*) AS sessions,
    count(*) FILTER (events = 1) AS single_event_sessions,
    avg(duration) AS avg_session_duration, avg(span) AS avg_span_seconds
FROM cut
GROUP BY ALL
