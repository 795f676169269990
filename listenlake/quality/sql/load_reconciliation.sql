SELECT
    source_file_name, count(*) AS raw_rows, count(issue_type) AS invalid_rows,
    count(*) - count(issue_type) - coalesce(max(credits), 0) AS duplicate_rows,
    coalesce(max(credits), 0) AS new_events,
    min(source_file_loaded_at) AS first_loaded_at, max(source_file_loaded_at) AS last_loaded_at
FROM typed_payloads
LEFT JOIN (SELECT source_file_name, count(*) AS credits FROM first_loaded_copies GROUP BY ALL)
    USING (source_file_name)
GROUP BY source_file_name
