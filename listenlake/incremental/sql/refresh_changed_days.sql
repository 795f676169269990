SELECT
    *,
    event_date IN (
        SELECT event_ts::DATE FROM typed_payloads
        WHERE issue_type IS NULL AND source_file_loaded_at >= '2025-07-25 00:00:00+00'
    ) AS day_refreshed
FROM write_clustered_fact
