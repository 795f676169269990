SELECT country, count(*) AS users FROM chosen_users GROUP BY ALL
