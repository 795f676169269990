SELECT model, column_name, value, count(*) AS n_records
FROM (
    SELECT 'dim_users', 'User ID', user_id FROM stg_users
    UNION ALL SELECT 'dim_episodes', 'Episode ID', episode_id FROM stg_episodes
    UNION ALL SELECT 'fact_user_events', 'Event ID', event_id FROM distinct_events
) AS ids (model, column_name, value)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
