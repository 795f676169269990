SELECT DISTINCT ON (event_id) event_id, source_file_name
FROM typed_payloads
WHERE issue_type IS NULL
ORDER BY event_id, source_file_loaded_at, source_file_name
