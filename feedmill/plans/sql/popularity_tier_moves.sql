WITH hourly AS (
    SELECT user_id, year, month, day, hour, max(followers_count) AS user_public_metrics_followers_count
    FROM stored_users
    WHERE user_id IS NOT NULL AND followers_count IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT user_id, {{tier}} AS to_tier,
           lag(to_tier) OVER (PARTITION BY user_id ORDER BY year, month, day, hour) AS from_tier
    FROM hourly
)
SELECT from_tier, to_tier, count(*) AS step_count, count(DISTINCT user_id) AS user_count
FROM steps
WHERE from_tier IS NOT NULL
GROUP BY ALL
