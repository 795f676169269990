SELECT
    source, extract_date, count(*) AS raw_rows, count(DISTINCT id) AS ids,
    lag(ids) OVER (PARTITION BY source ORDER BY extract_date) AS previous_ids,
    coalesce(ids * 10 < previous_ids * 9, false) AS cut_short
FROM (
    SELECT 'user_extracts', extract_date, user_id FROM user_extracts
    UNION ALL SELECT 'episode_extracts', extract_date, episode_id FROM episode_extracts
) AS extracts (source, extract_date, id)
GROUP BY source, extract_date
