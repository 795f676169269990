SELECT
    event_id, event_type, duration, duration_seconds,
    CASE
        WHEN event_type IN ('pause', 'seek') THEN if(duration IS NULL, NULL, 'unexpected_duration')
        WHEN duration IS NULL THEN 'missing_duration'
        WHEN duration < 0 THEN 'negative_duration'
        WHEN duration_seconds > 0 AND duration > duration_seconds THEN 'longer_than_episode'
    END AS violation
FROM star_join
WHERE violation IS NOT NULL
