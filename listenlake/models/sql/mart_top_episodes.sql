SELECT
    episode_id,
    len(players) AS unique_plays,
    len(list_intersect(players, coalesce(completers, []))) AS unique_completions,
    (2000 * unique_completions + unique_plays) // (2 * unique_plays) / 1000 AS completion_rate
FROM (
    SELECT
        episode_id,
        list(DISTINCT user_id) FILTER (event_type = 'play') AS players,
        list(DISTINCT user_id) FILTER (event_type = 'complete') AS completers
    FROM stg_user_events
    GROUP BY ALL
)
WHERE len(players) > 0
