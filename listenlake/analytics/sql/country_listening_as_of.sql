SELECT
    date_trunc('month', event_ts)::DATE AS "month", past.country, count(*) AS plays,
    count(DISTINCT f.user_id) AS listeners, coalesce(sum(duration), 0)::BIGINT AS play_seconds,
    count(*) FILTER (past.country IS DISTINCT FROM today.country) AS moved_plays
FROM distinct_events f
ASOF LEFT JOIN users_history_snapshot past
    ON past.user_id = f.user_id AND event_ts >= past.valid_from
LEFT JOIN users_history_snapshot today ON today.user_id = past.user_id AND today.valid_to IS NULL
WHERE event_type = 'play'
GROUP BY ALL
