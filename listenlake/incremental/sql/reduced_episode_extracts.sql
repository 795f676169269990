SELECT DISTINCT ON (1, 2)
    extract_date, episode_id, podcast_id, title,
    try_cast(regexp_extract(release_date, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE)
        AS release_date,
    try_cast(regexp_extract(duration_seconds, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS duration_seconds
FROM episode_extracts
WHERE episode_id IS NOT NULL
ORDER BY ALL
