SELECT
    event_ts::DATE AS event_date, coalesce(f.event_type, 'all') AS event_type, count(*) AS events,
    count(DISTINCT user_id) AS listeners, count(DISTINCT episode_id) AS episodes
FROM distinct_events f
GROUP BY event_ts::DATE, ROLLUP (f.event_type)
