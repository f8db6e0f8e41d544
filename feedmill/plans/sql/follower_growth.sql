WITH daily AS (
    SELECT user_id, received_at::DATE AS seen_date,
           arg_max(user_public_metrics_followers_count, line_id) AS followers_count
    FROM landing_posts
    WHERE user_id IS NOT NULL AND user_public_metrics_followers_count IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(seen_date) OVER by_date AS previous_date, followers_count - lag(followers_count) OVER by_date AS change,
       change / (seen_date - previous_date) AS change_per_day
FROM daily
WINDOW by_date AS (PARTITION BY user_id ORDER BY seen_date)
