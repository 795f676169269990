SELECT row_number() OVER (ORDER BY completion_rate DESC, episode_id)::INT AS rank, *
FROM mart_top_episodes
QUALIFY rank <= 10
