SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_episode_id) AS share
FROM (
    SELECT
        from_episode_id, to_episode_id, count(*) AS transitions,
        count(DISTINCT user_id) AS listeners
    FROM (
        SELECT
            user_id, episode_id AS from_episode_id,
            lead(episode_id) OVER (PARTITION BY session_id ORDER BY event_ts, episode_id)
                AS to_episode_id
        FROM events_in_sessions
        WHERE event_type = 'play'
    )
    WHERE from_episode_id <> to_episode_id
    GROUP BY ALL
)
