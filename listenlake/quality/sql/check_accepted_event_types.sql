SELECT
    event_type AS value, count(*) AS n_records,
    min(source_file_loaded_at) AS first_loaded_at, max(source_file_loaded_at) AS last_loaded_at
FROM payload_fields
WHERE event_type NOT IN ('play', 'pause', 'seek', 'complete')
GROUP BY ALL
