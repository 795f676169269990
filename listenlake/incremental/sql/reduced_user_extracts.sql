SELECT DISTINCT ON (1, 2)
    extract_date, user_id,
    try_cast(regexp_extract(signup_date, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE)
        AS signup_date,
    country
FROM user_extracts
WHERE user_id IS NOT NULL
ORDER BY ALL
