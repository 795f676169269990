SELECT event_id, user_id, episode_id, event_ts, event_type, duration
FROM typed_payloads
WHERE issue_type IS NULL
