WITH {{table_rows}},
gone AS (
    SELECT if(table_name = 'stored_tweets', 'stored_engagement', 'stored_activity') AS fact, id AS gone_id
    FROM table_rows WHERE table_name IN ('stored_tweets', 'stored_users')
    GROUP BY ALL HAVING max(hour_start) < '2023-12-30 18:00'
),
judged AS (
    SELECT *, coalesce(hour_start < '2023-12-30 18:00', gone_id IS NOT NULL) AS is_old
    FROM table_rows LEFT JOIN gone ON fact = table_name AND gone_id = id
)
SELECT table_name, count(*) FILTER (is_old) AS rows_archived, count(*) FILTER (NOT is_old) AS rows_kept,
       count(DISTINCT id) - count(DISTINCT id) FILTER (NOT is_old) AS ids_gone,
       count(DISTINCT hour_start) FILTER (is_old) AS partitions_archived,
       count(DISTINCT hour_start) FILTER (NOT is_old) AS partitions_kept
FROM table_names LEFT JOIN judged USING (table_name)
GROUP BY table_name
