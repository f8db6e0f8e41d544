SELECT DISTINCT tweet_id, like_count, retweet_count, reply_count, quote_count, impression_count,
       coalesce(len(hashtags_list), 0) AS hashtags_count, coalesce(len(media_ids), 0) AS media_count
FROM stored_tweets
ANTI JOIN stored_engagement USING (tweet_id)
