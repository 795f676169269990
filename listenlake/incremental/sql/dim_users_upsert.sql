SELECT
    * EXCLUDE (extract_date),
    min(extract_date) OVER (PARTITION BY user_id) AS first_seen,
    extract_date AS last_seen,
    extract_date = (SELECT max(extract_date) FROM user_extracts) AS in_latest_extract
FROM reduced_user_extracts
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY user_id)
