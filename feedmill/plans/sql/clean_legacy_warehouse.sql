WITH {{table_rows}},
-- Each row's id, the columns that are never repaired, and the others before and after.
versions AS (
    SELECT 'stored_tweets' AS table_name, tweet_id AS id,
           json_array(*COLUMNS(* EXCLUDE (hashtags_list, media_ids))) AS fixed,
           json_array(hashtags_list, media_ids) AS stored,
           json_array(coalesce(hashtags_list, []), coalesce(media_ids, [])) AS repaired
    FROM stored_tweets
    UNION ALL SELECT 'stored_users', user_id, json_array(*COLUMNS(* EXCLUDE (user_popularity))),
                     json_array(user_popularity), json_array(coalesce(nullif(user_popularity, 'null'), {{tier}}))
    FROM (SELECT *, followers_count AS user_public_metrics_followers_count FROM stored_users)
    UNION ALL SELECT 'stored_places', place_id, json_array(year, month, day, hour),
                     to_json(texts), to_json([nullif(text, 'NaN') FOR text IN texts])
    FROM (SELECT *, list_value(*COLUMNS('^place_')) AS texts FROM stored_places)
    UNION ALL SELECT 'stored_media', media_id, json_array(year, month, day, hour),
                     json_array(media_type), json_array(nullif(media_type, 'NaN')) FROM stored_media
    UNION ALL SELECT 'stored_engagement', tweet_id, json_array(*COLUMNS(*)), '[]', '[]' FROM stored_engagement
    UNION ALL SELECT 'stored_activity', user_id, json_array(*COLUMNS(*)), '[]', '[]' FROM stored_activity
),
counts AS (
    SELECT table_name, count(fixed) AS rows_before, count(*) FILTER (id != 'NaN') AS accepted,
           count(*) FILTER (id != 'NaN' AND stored != repaired) AS rows_repaired,
           count(DISTINCT (id, fixed, repaired)) FILTER (id != 'NaN') AS rows_after
    FROM table_names LEFT JOIN versions USING (table_name)
    WHERE table_name != 'landing_posts'
    GROUP BY table_name
)
SELECT table_name, rows_before, rows_before - accepted AS rows_rejected, rows_repaired,
       accepted - rows_after AS rows_repeated, rows_after
FROM counts
