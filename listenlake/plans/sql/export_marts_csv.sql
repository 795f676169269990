SELECT
    'mart_top_episodes' AS mart, episode_id AS id, unique_plays, unique_completions,
    printf('%.3f', completion_rate) AS completion_rate
FROM mart_top_episodes
UNION ALL BY NAME
SELECT 'mart_user_session_metrics' AS mart, user_id AS id, * EXCLUDE (user_id)
FROM mart_user_session_metrics
