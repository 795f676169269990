WITH objects AS (
    SELECT
        (source_file_loaded_at AT TIME ZONE 'UTC')::DATE AS load_date,
        list_reverse(json_keys(data)) AS names, list_reverse(json_type(data, '$.*')) AS kinds
    FROM raw_event_files
    WHERE json_type(data) = 'OBJECT'
),
fields AS (
    SELECT load_date, field, lower(kinds[list_position(names, field)]) AS kind
    FROM (SELECT *, unnest(list_distinct(names)) AS field FROM objects)
)
SELECT
    field,
    CASE
        WHEN kind = 'varchar' THEN 'string'
        WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        ELSE kind
    END AS json_type,
    count(*) AS payloads, min(load_date) AS first_load_date, max(load_date) AS last_load_date,
    field IN ('user_id', 'episode_id', 'timestamp', 'event_type', 'duration') AS canonical
FROM fields
GROUP BY ALL
