SELECT * FROM stg_episodes
WHERE episode_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY episode_id ORDER BY podcast_id, title, release_date, duration_seconds
) = 1
