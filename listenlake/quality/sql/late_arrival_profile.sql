WITH delays AS (
    SELECT
        (source_file_loaded_at AT TIME ZONE 'UTC')::DATE AS load_date, event_ts::DATE AS event_date,
        epoch_us(source_file_loaded_at) - epoch_us(event_ts) AS micros,
        micros // 1000000 - (micros % 1000000 < 0)::INT AS delay
    FROM typed_payloads
    WHERE issue_type IS NULL
)
SELECT
    load_date, count(*) AS events, count(*) FILTER (delay > 86400) AS late_events,
    count(*) FILTER (delay < 0) AS future_events, count(DISTINCT event_date) AS event_days,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_delay,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY ALL
