-- The 24 checks over the raw rows loaded before each run date; 'infinity' takes all rows.
WITH runs AS (
    SELECT unnest(['2025-05-01', '2025-06-01', '2025-07-01', '2025-08-01', 'infinity'])::DATE
        AS run_date
),
loaded AS (
    SELECT * FROM runs JOIN typed_payloads ON source_file_loaded_at AT TIME ZONE 'UTC' < run_date
),
fact AS (
    SELECT DISTINCT ON (run_date, event_id) * FROM loaded
    WHERE issue_type IS NULL
    ORDER BY run_date, event_id, duration DESC NULLS LAST, user_id
),
of_staging AS (
    SELECT
        run_date,
        count(*) - count(event_id) AS "stg_user_events/event_id/not_null",
        count(*) - count(user_id) AS "stg_user_events/user_id/not_null",
        count(*) - count(episode_id) AS "stg_user_events/episode_id/not_null",
        count(*) - count(event_ts) AS "stg_user_events/event_ts/not_null",
        count(DISTINCT event_type) FILTER (event_type NOT IN ('play', 'pause', 'seek', 'complete'))
            AS "stg_user_events/event_type/accepted_values"
    FROM loaded WHERE issue_type IS NULL GROUP BY ALL
),
of_quarantine AS (
    SELECT
        run_date,
        count(DISTINCT issue_type) AS "stg_user_events_invalid/issue_type/accepted_values"
    FROM loaded
    WHERE issue_type NOT IN (
        'missing_event_type', 'invalid_event_type', 'missing_timestamp', 'malformed_timestamp',
        'missing_user_id', 'missing_episode_id', 'other_issue'
    )
    GROUP BY ALL
),
of_fact AS (
    SELECT
        run_date,
        count(*) - count(event_id) AS "fact_user_events/Event ID/not_null",
        count(*) - count(event_ts) AS "fact_user_events/Event Timestamp/not_null",
        count(*) - count(user_id) AS "fact_user_events/User ID/not_null",
        count(*) - count(episode_id) AS "fact_user_events/Episode ID/not_null",
        count(DISTINCT event_id) FILTER (copies > 1) AS "fact_user_events/Event ID/unique",
        count(DISTINCT event_type) FILTER (event_type NOT IN ('play', 'pause', 'seek', 'complete'))
            AS "fact_user_events/Event Type/accepted_values",
        count(*) FILTER (year(event_ts) < 2024)
            AS "fact_user_events/Event Timestamp/accepted_range",
        count(*) FILTER (user_id NOT IN (SELECT user_id FROM chosen_users))
            AS "fact_user_events/User ID/relationships",
        count(*) FILTER (episode_id NOT IN (SELECT episode_id FROM chosen_episodes))
            AS "fact_user_events/Episode ID/relationships"
    FROM (SELECT *, count(*) OVER (PARTITION BY run_date, event_id) AS copies FROM fact)
    GROUP BY run_date
),
of_users AS (
    SELECT
        count(*) - count(user_id) AS "stg_users/user_id/not_null",
        count(*) - count(user_id) AS "dim_users/User ID/not_null",
        count(DISTINCT user_id) FILTER (copies > 1) AS "dim_users/User ID/unique"
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS copies FROM stg_users)
),
of_episodes AS (
    SELECT
        count(*) - count(episode_id) AS "stg_episodes/episode_id/not_null",
        count(*) - count(podcast_id) AS "stg_episodes/podcast_id/not_null",
        count(*) - count(episode_id) AS "dim_episodes/Episode ID/not_null",
        count(*) - count(podcast_id) AS "dim_episodes/Podcast ID/not_null",
        count(*) - count(duration_seconds) AS "dim_episodes/Duration (seconds)/not_null",
        count(DISTINCT episode_id) FILTER (copies > 1) AS "dim_episodes/Episode ID/unique"
    FROM (SELECT *, count(*) OVER (PARTITION BY episode_id) AS copies FROM stg_episodes)
),
wide AS (
    SELECT * FROM runs
    LEFT JOIN of_staging USING (run_date)
    LEFT JOIN of_quarantine USING (run_date)
    LEFT JOIN of_fact USING (run_date)
    JOIN of_users ON true
    JOIN of_episodes ON true
)
SELECT
    run_date,
    split_part(label, '/', 1) AS model,
    split_part(label, '/', 2) AS column_name,
    split_part(label, '/', 3) AS check_name,
    coalesce(found, 0) AS failures,
    if(found > 0, 'fail', 'pass') AS status
FROM wide UNPIVOT INCLUDE NULLS (found FOR label IN (COLUMNS('/')))
