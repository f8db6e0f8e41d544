SELECT user_id, line_id, received_at::TIMESTAMP AS seen_at, user_username AS username, user_name AS name,
       user_location AS location, user_verified AS verified, user_public_metrics_followers_count AS followers_count,
       user_public_metrics_following_count AS following_count, user_public_metrics_tweet_count AS tweet_count,
       {{tier}} AS user_popularity
FROM landing_posts
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1
