SELECT dayname(slot) AS week_day, isodow(slot)::INT AS day_order, hour(slot)::INT AS hour,
       dayname(slot) IN ('Friday', 'Saturday') AS is_weekend, count(DISTINCT tweet_id) AS tweet_count,
       count(DISTINCT author_id) AS author_count,
       count(DISTINCT tweet_id) FILTER (who_can_reply != 'everyone') AS limited_reply_count
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS week(slot)
LEFT JOIN stored_tweets ON isodow(tweet_date) = isodow(slot) AND hour(tweet_date) = hour(slot)
GROUP BY slot
