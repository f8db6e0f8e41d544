SELECT dayname(tweet_date) AS week_day, isodow(tweet_date)::INT AS day_order, count(*) AS count
FROM stored_tweets
GROUP BY ALL
