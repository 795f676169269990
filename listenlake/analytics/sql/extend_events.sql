SELECT event_id, user_id, episode_id, event_ts, event_type, duration, seek_to, device, ad_id
FROM typed_payloads
WHERE issue_type IS NULL OR (event_type = 'ad_impression' AND flaw IS NULL)
