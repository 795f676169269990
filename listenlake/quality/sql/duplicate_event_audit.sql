SELECT
    event_id, count(*) AS copies, count(DISTINCT source_file_name) AS files,
    bool_or(p.duration IS DISTINCT FROM kept.duration) AS conflicting,
    (coalesce(sum(p.duration), 0) - coalesce(max(kept.duration), 0))::BIGINT AS excess_duration
FROM typed_payloads p JOIN distinct_events kept USING (event_id)
WHERE issue_type IS NULL
GROUP BY ALL
HAVING count(*) > 1
