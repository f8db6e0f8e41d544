SELECT DISTINCT user_id, tweet_count, followers_count, following_count
FROM stored_users
ANTI JOIN stored_activity USING (user_id)
WHERE user_id IS NOT NULL
