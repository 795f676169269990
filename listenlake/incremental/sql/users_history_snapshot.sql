SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT * EXCLUDE (extract_date), extract_date::TIMESTAMP AS valid_from
    FROM reduced_user_extracts
    QUALIFY (signup_date, country) IS DISTINCT FROM
        lag((signup_date, country)) OVER (PARTITION BY user_id ORDER BY extract_date)
)
