WITH labelled AS (
    SELECT 'media' AS panel, media_type AS label, media_id AS id FROM stored_media WHERE media_type <> 'NaN'
    UNION ALL SELECT 'popularity', user_popularity, user_id FROM stored_users WHERE user_popularity <> 'null'
)
SELECT panel, label, count(*) AS row_count, count(DISTINCT id) AS id_count,
       count(DISTINCT id) FILTER (labels = 1) AS only_count
FROM (SELECT *, count(DISTINCT label) OVER (PARTITION BY panel, id) AS labels FROM labelled)
GROUP BY ALL
