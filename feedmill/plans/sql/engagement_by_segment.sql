WITH {{posts}},
segments AS (
    SELECT {{tier}} AS tier, engagement, public_metrics_impression_count AS impressions,
           CASE WHEN len(attachments_media_keys) = 0 THEN 'none'
                WHEN media_type IN ('photo', 'video', 'animated_gif') THEN media_type ELSE 'other' END AS media_kind
    FROM posts
)
SELECT coalesce(tier, 'all') AS tier, coalesce(media_kind, 'all') AS media_kind, count(*) AS post_count,
       sum(engagement)::BIGINT AS engagement_sum, median(engagement::DOUBLE) AS median_engagement,
       sum(engagement) FILTER (impressions > 0) / sum(impressions) FILTER (impressions > 0) AS engagement_rate
FROM segments
GROUP BY CUBE (segments.tier, segments.media_kind)
HAVING count(*) > 0
