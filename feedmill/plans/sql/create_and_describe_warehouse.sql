WITH columns AS (
    SELECT 'dim_tweet' AS table_name, row_number() OVER () AS position, * FROM (DESCRIBE stored_tweets)
    UNION ALL SELECT 'dim_user', row_number() OVER (), * FROM (DESCRIBE stored_users)
    UNION ALL SELECT 'dim_place', row_number() OVER (), * FROM (DESCRIBE stored_places)
    UNION ALL SELECT 'dim_media', row_number() OVER (), * FROM (DESCRIBE stored_media)
    UNION ALL SELECT 'fact_tweet_engagement', row_number() OVER (), * FROM (DESCRIBE stored_engagement)
    UNION ALL SELECT 'fact_user_activity', row_number() OVER (), * FROM (DESCRIBE stored_activity)
),
contents AS (
    SELECT 'dim_tweet' AS table_name, to_json(t) AS content FROM stored_tweets t
    UNION ALL SELECT 'dim_user', to_json(t) FROM stored_users t
    UNION ALL SELECT 'dim_place', to_json(t) FROM stored_places t
    UNION ALL SELECT 'dim_media', to_json(t) FROM stored_media t
    UNION ALL SELECT 'fact_tweet_engagement', to_json(t) FROM stored_engagement t
    UNION ALL SELECT 'fact_user_activity', to_json(t) FROM stored_activity t
)
SELECT table_name, column_name, position::INT AS position,
       CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'VARCHAR[]' THEN 'array<string>'
            WHEN column_type = 'INTEGER' THEN 'int' WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE lower(column_type) END AS data_type,
       column_name IN ('year', 'month', 'day', 'hour') AS is_partition,
       count(content) AS row_count, count(content) FILTER (json_type(content, column_name) = 'NULL') AS null_count
FROM columns
LEFT JOIN contents USING (table_name)
GROUP BY ALL
