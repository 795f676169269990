SELECT
    model, layer, if(layer = 'marts', 'table', 'view') AS materialized, row_count,
    count(status) AS checks, count(*) FILTER (status = 'fail') AS failed_checks
FROM (
    SELECT 'stg_user_events', 'staging', count(*) FROM stg_user_events
    UNION ALL SELECT 'stg_user_events_invalid', 'staging', count(*) FROM stg_user_events_invalid
    UNION ALL SELECT 'stg_users', 'staging', count(*) FROM stg_users
    UNION ALL SELECT 'stg_episodes', 'staging', count(*) FROM stg_episodes
    UNION ALL SELECT 'int_user_sessions', 'intermediate', count(*) FROM int_user_sessions
    UNION ALL SELECT 'dim_users', 'marts', count(*) FROM dim_users
    UNION ALL SELECT 'dim_episodes', 'marts', count(*) FROM dim_episodes
    UNION ALL SELECT 'fact_user_events', 'marts', count(*) FROM fact_user_events
    UNION ALL SELECT 'mart_top_episodes', 'marts', count(*) FROM mart_top_episodes
    UNION ALL SELECT 'mart_user_session_metrics', 'marts', count(*) FROM mart_user_session_metrics
) AS built (model, layer, row_count)
LEFT JOIN check_report USING (model)
GROUP BY ALL
