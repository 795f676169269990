SELECT
    reason AS issue_type,
    count(data) AS invalid_rows,
    count(data) / nullif((SELECT count(*) FROM raw_event_files), 0) AS share,
    if(count(data) * 100 > (SELECT count(*) FROM raw_event_files), 'fail', 'pass') AS status
FROM unnest([
    'missing_event_type', 'invalid_event_type', 'missing_timestamp', 'malformed_timestamp',
    'missing_user_id', 'missing_episode_id', 'other_issue'
]) AS reasons (reason)
LEFT JOIN typed_payloads p ON p.issue_type = reason
GROUP BY reason
