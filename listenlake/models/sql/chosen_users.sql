SELECT * FROM stg_users
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY signup_date, country) = 1
