WITH RECURSIVE links (here, there) AS (
    SELECT from_episode_id, to_episode_id FROM episode_transitions WHERE listeners >= 3
    UNION ALL
    SELECT to_episode_id, from_episode_id FROM episode_transitions WHERE listeners >= 3
),
reach (episode_id, reached) AS (
    SELECT episode_id, episode_id FROM mart_top_episodes
    UNION
    SELECT episode_id, there FROM reach JOIN links ON here = reached
)
SELECT episode_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY ALL
