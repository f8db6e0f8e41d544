WITH {{posts}},
merged AS (SELECT id AS tweet_id, public_metrics_like_count AS like_count, {{post_hour}} FROM posts),
fates AS (
    SELECT year, month, day, hour, like_count, 'merged' AS fate FROM merged
    UNION ALL
    SELECT year, month, day, hour, stored_tweets.like_count, if(merged.tweet_id IS NULL, 'kept', 'replaced')
    FROM stored_tweets
    LEFT JOIN merged USING (tweet_id, year, month, day, hour)
)
SELECT year, month, day, hour, count(*) FILTER (fate = 'kept') AS rows_kept,
       count(*) FILTER (fate = 'replaced') AS rows_replaced, count(*) FILTER (fate = 'merged') AS posts_merged,
       count(*) FILTER (fate != 'replaced') AS rows_after,
       coalesce(sum(like_count) FILTER (fate != 'replaced'), 0)::BIGINT AS like_sum
FROM fates
GROUP BY ALL
