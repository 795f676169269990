WITH copies AS (
    SELECT
        event_id, duration, event_ts::DATE AS event_date,
        source_file_loaded_at < '2025-06-15 00:00:00+00' AS early,
        event_date BETWEEN '2025-06-01' AND '2025-06-30' AS rebuilt
    FROM typed_payloads
    WHERE issue_type IS NULL AND (early OR rebuilt)
)
SELECT
    event_date, count(*) FILTER (was_stored) AS events_before, count(*) AS events_after,
    coalesce(sum(kept), 0)::BIGINT AS duration_after, rebuilt
FROM (
    SELECT event_id, event_date, rebuilt, bool_or(early) AS was_stored, max(duration) AS kept
    FROM copies
    GROUP BY ALL
)
GROUP BY ALL
