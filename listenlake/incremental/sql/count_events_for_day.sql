SELECT
    DATE '2025-07-01' AS event_date, count(*) AS all_events,
    count(*) FILTER (event_type = 'complete') AS typed_events
FROM distinct_events
WHERE event_ts::DATE = '2025-07-01'
