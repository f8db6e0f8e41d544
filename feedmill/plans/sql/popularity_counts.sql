SELECT user_popularity, count(*) AS count FROM stored_users WHERE user_popularity <> 'null' GROUP BY ALL
