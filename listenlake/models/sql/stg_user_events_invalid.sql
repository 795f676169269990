SELECT
    data, user_id, episode_id, time_text AS "timestamp", event_type, duration_text AS duration,
    issue_type
FROM typed_payloads
WHERE issue_type IS NOT NULL
