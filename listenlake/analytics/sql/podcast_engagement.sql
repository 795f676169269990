SELECT
    podcast_id, count(DISTINCT episode_id) AS episodes_played, count(DISTINCT user_id) AS listeners,
    count(DISTINCT user_id) FILTER (episodes > 1) AS returning_listeners,
    count(*) AS unique_plays, sum(completed)::BIGINT AS unique_completions,
    (2000 * unique_completions + unique_plays) // (2 * unique_plays) / 1000 AS completion_rate
FROM (
    SELECT *, count(*) OVER (PARTITION BY podcast_id, user_id) AS episodes
    FROM episode_engagement LEFT JOIN chosen_episodes USING (episode_id)
)
GROUP BY podcast_id
