SELECT
    row_number() OVER (ORDER BY unique_completions DESC, episode_id)::INT AS rank,
    episode_id, podcast_id, title, unique_plays, unique_completions, completion_rate
FROM mart_top_episodes LEFT JOIN chosen_episodes USING (episode_id)
QUALIFY rank <= 10
