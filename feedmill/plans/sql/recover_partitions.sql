SELECT year, month, day, hour, count(*) AS row_count, count(DISTINCT tweet_id) AS tweet_count,
       min(tweet_date)::TIMESTAMP AS first_tweet_date, max(tweet_date)::TIMESTAMP AS last_tweet_date
FROM stored_tweets
GROUP BY ALL
