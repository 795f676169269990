SELECT DISTINCT ON (event_id)
    event_id, user_id, episode_id, event_ts, event_type, duration, event_ts::DATE AS event_date,
    source_file_loaded_at AS loaded_at
FROM typed_payloads
WHERE issue_type IS NULL
ORDER BY event_id, loaded_at, duration DESC NULLS LAST, user_id
