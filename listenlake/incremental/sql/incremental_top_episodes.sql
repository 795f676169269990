WITH early_players AS (
    SELECT episode_id, user_id, bool_or(event_type = 'complete') AS completed
    FROM typed_payloads
    WHERE issue_type IS NULL AND source_file_loaded_at < '2025-07-25 00:00:00+00'
    GROUP BY ALL
    HAVING bool_or(event_type = 'play')
)
SELECT
    m.*, unique_plays - count(user_id) AS plays_added,
    unique_completions - count(*) FILTER (completed) AS completions_added
FROM mart_top_episodes m LEFT JOIN early_players USING (episode_id)
GROUP BY 1, 2, 3, 4
