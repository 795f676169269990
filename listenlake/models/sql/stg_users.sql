SELECT
    user_id,
    try_cast(regexp_extract(signup_date, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE)
        AS signup_date,
    country
FROM raw_users
