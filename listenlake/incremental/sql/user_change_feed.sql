WITH nights AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM user_extracts)
),
older AS (
    SELECT next_date AS extract_date, user_id, signup_date, country
    FROM reduced_user_extracts JOIN nights USING (extract_date)
    WHERE next_date IS NOT NULL
)
SELECT
    extract_date, user_id,
    CASE
        WHEN o.user_id IS NULL THEN 'insert'
        WHEN n.user_id IS NULL THEN 'delete'
        WHEN (o.signup_date, o.country) IS DISTINCT FROM (n.signup_date, n.country) THEN 'update'
    END AS change_type,
    o.signup_date AS old_signup_date, o.country AS old_country,
    n.signup_date AS new_signup_date, n.country AS new_country
FROM older o FULL JOIN reduced_user_extracts n USING (extract_date, user_id)
WHERE change_type IS NOT NULL
