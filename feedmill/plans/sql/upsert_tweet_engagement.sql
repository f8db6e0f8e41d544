WITH {{posts}}
SELECT *, 'kept' AS action FROM stored_engagement WHERE tweet_id NOT IN (SELECT id FROM posts)
UNION ALL
SELECT id, public_metrics_like_count, public_metrics_retweet_count, public_metrics_reply_count,
       public_metrics_quote_count, public_metrics_impression_count, coalesce(len(hashtags), 0),
       coalesce(len(attachments_media_keys), 0),
       if(id IN (SELECT tweet_id FROM stored_engagement), 'updated', 'inserted')
FROM posts
