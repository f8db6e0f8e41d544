WITH {{page_posts}},
fetched AS (SELECT page_id, id, page_id = min(page_id) OVER (PARTITION BY id) AS is_first FROM page_posts)
SELECT keyword, fetched_at::DATE AS fetch_date, count(DISTINCT page_id) AS page_count,
       count(DISTINCT page_id) FILTER (state = 'failed') AS failed_pages,
       count(DISTINCT page_id) FILTER (state = 'unreadable') AS unreadable_pages,
       count(DISTINCT page_id) FILTER (state = 'empty') AS empty_pages,
       count(DISTINCT page_id) FILTER (state = 'usable') AS usable_pages,
       count(id) AS post_count, count(DISTINCT id) AS distinct_posts, count(DISTINCT id) FILTER (is_first) AS new_posts
FROM classified_pages
LEFT JOIN fetched USING (page_id)
GROUP BY ALL
