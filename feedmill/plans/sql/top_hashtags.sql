SELECT row_number() OVER (ORDER BY count(*) DESC, hashtag)::INT AS rank, hashtag, count(*) AS count
FROM (SELECT unnest(hashtags_list) AS hashtag FROM stored_tweets)
WHERE hashtag IS NOT NULL
GROUP BY hashtag
QUALIFY rank <= 10
