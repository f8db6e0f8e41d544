WITH observations AS (
    SELECT *, likes - lag(likes) OVER (PARTITION BY id ORDER BY line_id) AS step
    FROM (
        SELECT DISTINCT id, line_id, received_at::TIMESTAMP AS seen, public_metrics_like_count AS likes
        FROM landing_posts
    )
    WHERE likes IS NOT NULL
)
SELECT id AS tweet_id, count(*) AS observation_count,
       arg_min(seen, line_id) AS first_seen, arg_max(seen, line_id) AS last_seen,
       arg_min(likes, line_id) AS first_likes, arg_max(likes, line_id) AS last_likes,
       CASE WHEN last_seen > first_seen
            THEN (last_likes - first_likes) / ((epoch_us(last_seen) - epoch_us(first_seen)) / 3.6e9)
       END AS likes_per_hour,
       max(step) AS largest_step, count(*) FILTER (step < 0) AS drop_count
FROM observations
GROUP BY id
HAVING count(*) >= 2
