SELECT * FROM stg_users AS shown ("User ID", "Signup Date", "Country")
