-- Payload fields typed. `flaw` is the first thing wrong with a row, its event type aside.
SELECT
    *,
    md5(user_id || '-' || episode_id || '-' || time_text || '-' || event_type) AS event_id,
    if(
        regexp_full_match(
            time_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'
        ) AND time_text NOT LIKE '0000%',
        try_cast(regexp_extract(time_text, '^.{19}(\.\d{1,6})?') AS TIMESTAMP),
        NULL
    ) AS event_ts,
    try_cast(regexp_extract(duration_text, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS duration,
    try_cast(regexp_extract(seek_text, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS seek_to,
    CASE
        WHEN coalesce(time_text, '') = '' THEN 'missing_timestamp'
        WHEN NOT regexp_matches(time_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
            THEN 'malformed_timestamp'
        WHEN user_id IS NULL THEN 'missing_user_id'
        WHEN episode_id IS NULL THEN 'missing_episode_id'
        WHEN event_ts IS NULL OR (duration IS NULL AND duration_text IS NOT NULL) THEN 'other_issue'
    END AS flaw,
    CASE
        WHEN event_type IN ('play', 'pause', 'seek', 'complete') THEN flaw
        WHEN event_type IS NULL THEN 'missing_event_type'
        ELSE 'invalid_event_type'
    END AS issue_type
FROM payload_fields
