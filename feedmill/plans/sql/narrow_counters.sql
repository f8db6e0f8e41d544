SELECT tweet_id, try_cast(retweet_count AS INT) AS retweet_count, try_cast(reply_count AS INT) AS reply_count,
       try_cast(like_count AS INT) AS like_count, try_cast(quote_count AS INT) AS quote_count,
       try_cast(impression_count AS INT) AS impression_count,
       len([n FOR n IN [t.retweet_count, t.reply_count, t.like_count, t.quote_count, t.impression_count]
            IF n NOT BETWEEN -2147483648 AND 2147483647])::INT AS overflow_count
FROM stored_tweets t
