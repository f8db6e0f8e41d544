WITH {{post_hashtags}}
SELECT hashtag, count(*) AS post_count, count(DISTINCT author_id) AS author_count,
       min(created_at)::TIMESTAMP AS first_used, max(created_at)::TIMESTAMP AS last_used,
       coalesce(sum(public_metrics_like_count), 0)::BIGINT AS like_sum,
       coalesce(sum(public_metrics_retweet_count), 0)::BIGINT AS retweet_sum,
       coalesce(sum(public_metrics_impression_count), 0)::BIGINT AS impression_sum,
       first(id ORDER BY coalesce(public_metrics_like_count, 0) DESC, id) AS top_tweet_id
FROM post_hashtags
GROUP BY hashtag
