-- The five dashboard results over the dimension rows in tweets, users and attachments.
panels AS (
    SELECT 'hashtags' AS panel, label, count(*) AS value
    FROM (SELECT unnest(hashtags_list) AS label FROM tweets) GROUP BY label
    UNION ALL SELECT 'users', username, max(followers_count) FROM users GROUP BY username
    UNION ALL SELECT 'weekdays', dayname(tweet_date), count(*) FROM tweets GROUP BY dayname(tweet_date)
    UNION ALL SELECT 'media', media_type, count(*)
    FROM attachments WHERE media_type <> 'NaN' GROUP BY media_type
    UNION ALL SELECT 'popularity', user_popularity, count(*) FROM users WHERE user_popularity <> 'null' GROUP BY ALL
)
SELECT *
FROM panels
WHERE label IS NOT NULL
QUALIFY panel NOT IN ('hashtags', 'users')
     OR row_number() OVER (PARTITION BY panel ORDER BY value DESC NULLS LAST, label) <= 10
