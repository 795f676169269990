SELECT 'dim_users' AS model, 'User ID' AS column_name, * FROM stg_users WHERE user_id IS NULL
UNION ALL BY NAME
SELECT 'dim_episodes' AS model, 'Episode ID' AS column_name, *
FROM stg_episodes WHERE episode_id IS NULL
UNION ALL BY NAME
SELECT 'dim_episodes' AS model, 'Podcast ID' AS column_name, *
FROM stg_episodes WHERE podcast_id IS NULL
UNION ALL BY NAME
SELECT 'dim_episodes' AS model, 'Duration (seconds)' AS column_name, *
FROM stg_episodes WHERE duration_seconds IS NULL
