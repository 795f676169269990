SELECT
    *,
    (epoch_us(TIMESTAMPTZ '2025-08-02 00:00:00+00') - epoch_us(last_loaded_at)) / 1e6 AS age_seconds
FROM (
    SELECT 'raw_event_files', max(source_file_loaded_at) FROM raw_event_files
    UNION ALL
    SELECT 'user_extracts', max(extract_date)::TIMESTAMP AT TIME ZONE 'UTC' FROM user_extracts
    UNION ALL
    SELECT 'episode_extracts', max(extract_date)::TIMESTAMP AT TIME ZONE 'UTC' FROM episode_extracts
) AS sources (source, last_loaded_at)
