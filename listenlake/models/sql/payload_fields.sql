-- Each raw row with its payload's top-level keys as text. The last of a repeated key wins.
SELECT
    data, source_file_loaded_at, source_file_name,
    texts[list_position(names, 'user_id')] AS user_id,
    texts[list_position(names, 'episode_id')] AS episode_id,
    texts[list_position(names, 'timestamp')] AS time_text,
    texts[list_position(names, 'event_type')] AS event_type,
    texts[list_position(names, 'duration')] AS duration_text,
    texts[list_position(names, 'seek_to')] AS seek_text,
    texts[list_position(names, 'device')] AS device,
    texts[list_position(names, 'ad_id')] AS ad_id
FROM (
    SELECT
        *,
        list_reverse(json_keys(data)) AS names,
        list_reverse(json_extract_string(data, '$.*')) AS texts
    FROM raw_event_files
)
