CASE WHEN user_public_metrics_followers_count > 5000 THEN 'High'
     WHEN user_public_metrics_followers_count >= 1000 THEN 'Middle' ELSE 'Low' END
