WITH offered AS (
    SELECT DISTINCT user_id, user_username AS username, user_name AS name, user_description AS profile_description,
           user_location AS location, user_profile_image_url AS profile_image, user_pinned_tweet_id AS pinned_tweet_id,
           user_created_at AS profile_creation_date, user_protected AS protected, user_verified AS verified,
           user_public_metrics_followers_count AS followers_count,
           user_public_metrics_following_count AS following_count, user_public_metrics_tweet_count AS tweet_count,
           user_public_metrics_listed_count AS listed_count, {{tier}} AS user_popularity, {{post_hour}}
    FROM landing_posts
    WHERE user_id IS NOT NULL
)
SELECT * FROM offered ANTI JOIN stored_users USING (user_id, year, month, day, hour)
