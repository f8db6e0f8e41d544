posts AS (
    SELECT *, created_at::DATE AS post_date,
           coalesce(public_metrics_like_count, 0) + coalesce(public_metrics_retweet_count, 0)
               + coalesce(public_metrics_reply_count, 0) + coalesce(public_metrics_quote_count, 0) AS engagement
    FROM landing_posts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
)
