WITH nights AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM episode_extracts)
),
older AS (
    SELECT next_date AS extract_date, * EXCLUDE (extract_date, next_date)
    FROM reduced_episode_extracts JOIN nights USING (extract_date)
    WHERE next_date IS NOT NULL
)
SELECT
    extract_date, episode_id,
    CASE
        WHEN o.episode_id IS NULL THEN 'insert'
        WHEN n.episode_id IS NULL THEN 'delete'
        WHEN (o.podcast_id, o.title, o.release_date, o.duration_seconds) IS DISTINCT FROM
            (n.podcast_id, n.title, n.release_date, n.duration_seconds) THEN 'update'
    END AS change_type,
    o.podcast_id AS old_podcast_id, o.title AS old_title, o.release_date AS old_release_date,
    o.duration_seconds AS old_duration_seconds,
    n.podcast_id AS new_podcast_id, n.title AS new_title, n.release_date AS new_release_date,
    n.duration_seconds AS new_duration_seconds
FROM older o FULL JOIN reduced_episode_extracts n USING (extract_date, episode_id)
WHERE change_type IS NOT NULL
