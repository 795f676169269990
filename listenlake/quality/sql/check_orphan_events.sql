SELECT event_id, 'User ID' AS column_name, user_id AS missing_id, event_ts
FROM star_join WHERE NOT user_known
UNION ALL
SELECT event_id, 'Episode ID', episode_id, event_ts
FROM star_join WHERE NOT episode_known
