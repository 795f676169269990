SELECT
    d.podcast_id, d.event_date,
    count(DISTINCT event_id) FILTER (p.event_date = d.event_date) AS plays,
    count(DISTINCT user_id) FILTER (p.event_date = d.event_date) AS listeners_1d,
    count(DISTINCT user_id) FILTER (p.event_date > d.event_date - 7) AS listeners_7d,
    count(DISTINCT user_id) AS listeners_30d
FROM (SELECT DISTINCT podcast_id, event_date FROM show_plays) d
JOIN show_plays p
    ON p.podcast_id = d.podcast_id AND p.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY ALL
