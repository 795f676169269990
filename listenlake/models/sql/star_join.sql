SELECT
    f.*, u.* EXCLUDE (user_id), e.* EXCLUDE (episode_id),
    u.user_id IS NOT NULL AS user_known, e.episode_id IS NOT NULL AS episode_known
FROM distinct_events f
LEFT JOIN chosen_users u ON u.user_id = f.user_id
LEFT JOIN chosen_episodes e ON e.episode_id = f.episode_id
