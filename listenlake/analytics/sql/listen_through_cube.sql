SELECT
    ['country_podcast', 'country', 'podcast', 'total'][grouping(country, podcast_id) + 1] AS level,
    country, podcast_id, count(*) AS completes, count(DISTINCT user_id) AS listeners,
    avg(least(duration / duration_seconds, 1)) AS avg_listen_through
FROM star_join
WHERE event_type = 'complete' AND duration >= 0 AND duration_seconds > 0
GROUP BY CUBE (country, podcast_id)
HAVING count(*) > 0
