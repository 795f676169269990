SELECT
    podcast_id, count(*) AS episodes, sum(duration_seconds)::BIGINT AS total_duration_seconds,
    min(release_date) AS first_release_date, max(release_date) AS last_release_date
FROM chosen_episodes
WHERE podcast_id IS NOT NULL
GROUP BY ALL
