WITH {{page_posts}},
gaps AS (
    SELECT page_id, count(DISTINCT post ->> 'author_id') FILTER (author IS NULL) AS users,
           count(DISTINCT post ->> '$.attachments.media_keys[0]') FILTER (media IS NULL) AS attachments,
           count(DISTINCT post ->> '$.geo.place_id') FILTER (place IS NULL) AS places
    FROM page_posts
    GROUP BY page_id
)
SELECT page_id, keyword, state, page ->> '$.meta.next_token' AS next_token,
       coalesce(json_array_length(page, '$.data'), 0)::INT AS post_count,
       coalesce(json_array_length(page, '$.includes.users'), 0)::INT AS user_count,
       coalesce(json_array_length(page, '$.includes.media'), 0)::INT AS media_count,
       coalesce(json_array_length(page, '$.includes.places'), 0)::INT AS place_count,
       coalesce(users, 0)::INT AS missing_user_count, coalesce(attachments, 0)::INT AS missing_media_count,
       coalesce(places, 0)::INT AS missing_place_count
FROM (SELECT *, CASE WHEN state IN ('empty', 'usable') THEN doc END AS page FROM classified_pages)
LEFT JOIN gaps USING (page_id)
