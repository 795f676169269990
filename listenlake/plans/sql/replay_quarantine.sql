WITH repaired AS (
    SELECT
        user_id, episode_id, duration, duration_text,
        translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS kind,
        regexp_replace(trim(time_text, ' '), '^(.{10}) ', '\1T', 's') AS written
    FROM typed_payloads
    WHERE issue_type IS NOT NULL
), recovered AS (
    SELECT
        md5(user_id || '-' || episode_id || '-' || written || '-' || kind) AS event_id,
        user_id, episode_id,
        try_cast(regexp_extract(written, '^.{19}(\.\d{1,6})?') AS TIMESTAMP) AS event_ts,
        kind AS event_type, duration
    FROM repaired
    WHERE kind IN ('play', 'pause', 'seek', 'complete')
        AND regexp_full_match(
            written,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'
        )
        AND written NOT LIKE '0000%' AND event_ts IS NOT NULL AND event_id IS NOT NULL
        AND (duration IS NULL) = (duration_text IS NULL)
)
SELECT
    later.*, recovered_rows,
    CASE
        WHEN earlier.event_id IS NULL THEN 'insert'
        WHEN (earlier.user_id, earlier.duration) IS DISTINCT FROM (later.user_id, later.duration)
            THEN 'update'
        ELSE 'same'
    END AS change_type
FROM (
    SELECT DISTINCT ON (event_id) * FROM (FROM recovered UNION ALL FROM stg_user_events)
    ORDER BY event_id, duration DESC NULLS LAST, user_id
) AS later
JOIN (SELECT event_id, count(*) AS recovered_rows FROM recovered GROUP BY ALL) USING (event_id)
LEFT JOIN distinct_events AS earlier USING (event_id)
