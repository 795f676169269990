SELECT DISTINCT
    event_id, event_ts,
    if(tail LIKE '-%', -1, 1) * (digits[1:2]::INT * 60 + digits[3:4]::INT) AS offset_minutes,
    event_ts - to_minutes(offset_minutes) AS event_ts_utc,
    event_ts::DATE <> event_ts_utc::DATE AS date_changes
FROM (
    SELECT
        event_id, event_ts, regexp_extract(time_text[20:], '[+-].*') AS tail,
        rpad(replace(tail[2:], ':', ''), 4, '0') AS digits
    FROM typed_payloads
    WHERE issue_type IS NULL
)
