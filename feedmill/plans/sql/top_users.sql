SELECT row_number() OVER (ORDER BY max(followers_count) DESC NULLS LAST, username)::INT AS rank, username,
       max(followers_count) AS followers_count
FROM stored_users
WHERE username IS NOT NULL
GROUP BY username
QUALIFY rank <= 10
