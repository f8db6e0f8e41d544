WITH panels AS (
    SELECT 'hashtags' AS panel, label, count(DISTINCT id) AS value
    FROM (SELECT id, unnest(hashtags) AS label FROM landing_posts) GROUP BY label
    UNION ALL SELECT 'users', user_username, max(user_public_metrics_followers_count) FROM landing_posts GROUP BY 2
    UNION ALL SELECT 'weekdays', dayname(created_at), count(DISTINCT id) FROM landing_posts GROUP BY 2
    UNION ALL SELECT 'media', media_type, count(DISTINCT media_media_key)
    FROM landing_posts WHERE media_type <> 'NaN' AND media_media_key IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'popularity', {{tier}}, count(DISTINCT user_id)
    FROM landing_posts WHERE user_id IS NOT NULL GROUP BY 2
)
SELECT *
FROM panels
WHERE label IS NOT NULL
QUALIFY panel NOT IN ('hashtags', 'users')
     OR row_number() OVER (PARTITION BY panel ORDER BY value DESC NULLS LAST, label) <= 10
