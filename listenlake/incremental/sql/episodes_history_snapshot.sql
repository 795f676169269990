SELECT *, lead(valid_from) OVER (PARTITION BY episode_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT * EXCLUDE (extract_date), extract_date::TIMESTAMP AS valid_from
    FROM reduced_episode_extracts
    QUALIFY (podcast_id, title, release_date, duration_seconds) IS DISTINCT FROM
        lag((podcast_id, title, release_date, duration_seconds))
            OVER (PARTITION BY episode_id ORDER BY extract_date)
)
